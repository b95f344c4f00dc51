SELECT location, time_bucket(INTERVAL 15 MINUTE, alert_ts) - to_minutes(age) AS window_start,
       count(*) AS pair_count, max(temp) AS max_temp, avg(temp) AS avg_temp
FROM (SELECT *, unnest([0, 15, 30, 45]) AS age FROM pairs WHERE type = 'red')
GROUP BY ALL
