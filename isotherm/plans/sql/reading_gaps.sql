WITH steps AS (
    SELECT station_id, lag(ts) OVER (PARTITION BY station_id ORDER BY ts) AS gap_start,
           ts AS gap_end
    FROM readings
    WHERE station_id IS NOT NULL
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM steps
WHERE gap_seconds > 86400
