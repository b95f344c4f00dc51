WITH measured AS (
    SELECT location, (epoch(time_bucket(INTERVAL 1 HOUR, ts)) / 3600)::BIGINT AS hour,
           count(*) AS n, avg(temp) AS mean
    FROM working_readings
    GROUP BY ALL
),
gaps AS (
    SELECT *, lead(hour) OVER in_order AS next_hour, lead(mean) OVER in_order AS next_mean
    FROM measured
    WINDOW in_order AS (PARTITION BY location ORDER BY hour)
),
filled AS (
    SELECT *, unnest(range(hour + 1, next_hour)) AS empty_hour
    FROM gaps
    WHERE next_hour - hour <= 24
)
SELECT location, to_timestamp(hour * 3600) AS hour_start, n AS reading_count, mean AS avg_temp
FROM measured
UNION ALL
SELECT location, to_timestamp(empty_hour * 3600), 0,
       mean + (next_mean - mean) * (empty_hour - hour) / (next_hour - hour)
FROM filled
