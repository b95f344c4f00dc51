WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ts, seq)
              - row_number() OVER (PARTITION BY station_id, temp ORDER BY ts, seq) AS run
    FROM readings
    WHERE station_id IS NOT NULL
)
SELECT station_id, min(ts) AS start_ts, max(ts) AS end_ts, temp, count(*) AS reading_count
FROM runs
GROUP BY station_id, temp, run
HAVING count(DISTINCT ts) >= 5 AND epoch_us(end_ts) - epoch_us(start_ts) >= 86400e6
