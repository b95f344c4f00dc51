SELECT station_id, count(*) AS alert_count,
       median((epoch_us(date) - epoch_us(ts)) / 1e6) AS median_skew_seconds,
       count(*) FILTER (is_recent AND ts <= TIMESTAMPTZ '2024-01-30 22:00:00+00')
           AS wrongly_recent_count,
       count(*) FILTER (NOT is_recent AND ts > TIMESTAMPTZ '2024-01-30 22:00:00+00')
           AS wrongly_old_count
FROM alerts
WHERE station_id IS NOT NULL
GROUP BY station_id
