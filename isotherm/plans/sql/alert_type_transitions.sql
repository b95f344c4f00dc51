WITH steps AS (
    SELECT location, lag(type) OVER in_order AS from_type, type AS to_type,
           (epoch_us(ts) - epoch_us(lag(ts) OVER in_order)) / 1e6 AS gap
    FROM alerts
    WHERE station_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY station_id ORDER BY ts, seq)
)
SELECT location, from_type, to_type, count(*) AS transition_count, avg(gap) AS avg_gap_seconds
FROM steps
WHERE from_type IS NOT NULL
GROUP BY ALL
