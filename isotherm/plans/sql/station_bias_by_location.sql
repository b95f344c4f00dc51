WITH hourly AS (
    SELECT location, station_id, time_bucket(INTERVAL 1 HOUR, ts) AS hour, avg(temp) AS own
    FROM working_readings
    WHERE station_id IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, own - avg(own) OVER (
        PARTITION BY location, hour
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS difference
    FROM hourly
)
SELECT location, station_id, count(*) AS hour_count, avg(difference) AS bias
FROM compared
WHERE difference IS NOT NULL
GROUP BY location, station_id
