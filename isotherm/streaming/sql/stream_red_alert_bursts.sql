WITH marked AS (
    SELECT station_id, ts, seq,
           epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY station_id ORDER BY ts, seq) AS pause
    FROM alerts
    WHERE type = 'red' AND station_id IS NOT NULL
),
numbered AS (
    SELECT *,
           count(*) FILTER (pause > 600e6) OVER (PARTITION BY station_id ORDER BY ts, seq) AS burst
    FROM marked
)
SELECT station_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS alert_count
FROM numbered
GROUP BY station_id, burst
