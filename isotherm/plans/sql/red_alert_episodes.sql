WITH numbered AS (
    SELECT *, lead(ts) OVER in_order AS next_ts,
           count(*) FILTER (type != 'red') OVER in_order AS episode
    FROM alerts
    WHERE station_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY station_id ORDER BY ts, seq)
),
episodes AS (
    SELECT first(seq ORDER BY ts, seq) AS first_seq, station_id, min(ts) AS start_ts,
           last(next_ts ORDER BY ts, seq) AS cleared_ts, count(*) AS alert_count
    FROM numbered
    WHERE type = 'red'
    GROUP BY station_id, episode
)
SELECT e.*, max(r.temp) AS max_temp
FROM episodes e
LEFT JOIN readings r
  ON r.station_id = e.station_id AND r.ts >= start_ts AND r.ts < coalesce(cleared_ts, 'infinity')
GROUP BY ALL
