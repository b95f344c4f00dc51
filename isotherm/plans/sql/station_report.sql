WITH of_readings AS (
    SELECT station, count(*) AS n, min(temp) AS min_temp, max(temp) AS max_temp,
           avg(temp) AS avg_temp
    FROM readings GROUP BY station
),
of_alerts AS (SELECT station, count(*) AS n FROM alerts GROUP BY station),
of_pairs AS (
    SELECT station, min(temp) AS red_min_temp, avg(temp) FILTER (is_recent) AS recent_red_avg_temp
    FROM pairs WHERE type = 'red' GROUP BY station
)
SELECT station, coalesce(r.n, 0) AS reading_count, coalesce(a.n, 0) AS alert_count,
       min_temp, max_temp, avg_temp, red_min_temp, recent_red_avg_temp
FROM of_readings r LEFT JOIN of_pairs USING (station) FULL JOIN of_alerts a USING (station)
