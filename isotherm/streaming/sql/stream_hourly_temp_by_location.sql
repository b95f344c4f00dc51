SELECT location, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start,
       count(*) AS reading_count, min(temp) AS min_temp, max(temp) AS max_temp,
       avg(temp) AS avg_temp
FROM readings
GROUP BY ALL
