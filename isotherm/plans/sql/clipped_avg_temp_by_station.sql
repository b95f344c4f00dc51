WITH RECURSIVE kept AS (
    SELECT station, temp, 0 AS rounds FROM readings
    UNION ALL
    SELECT station, temp, rounds + 1
    FROM (
        SELECT *,
               abs(temp - avg(temp) OVER own) > 3 * stddev_pop(temp) OVER own + 1e-6 AS is_outlier
        FROM kept
        WINDOW own AS (PARTITION BY station)
    )
    QUALIFY NOT is_outlier AND bool_or(is_outlier) OVER (PARTITION BY station)
)
SELECT station, max(count(*)) OVER (PARTITION BY station) AS reading_count, count(*) AS kept_count,
       avg(temp) AS avg_temp, rounds
FROM kept
GROUP BY station, rounds
QUALIFY rounds = max(rounds) OVER (PARTITION BY station)
