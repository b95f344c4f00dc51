WITH marked AS (
    SELECT station, temp, source = 'alert_records' AS is_alert,
           seq = min(seq) OVER (PARTITION BY source, record_key, record_value, ts) AS is_first
    FROM (SELECT * FROM readings UNION ALL BY NAME SELECT * FROM alerts)
)
SELECT station, count(temp) AS reading_count, count(temp) FILTER (is_first) AS distinct_readings,
       count(*) FILTER (is_alert) AS alert_count,
       count(*) FILTER (is_alert AND is_first) AS distinct_alerts,
       avg(temp) AS avg_temp, avg(temp) FILTER (is_first) AS distinct_avg_temp
FROM marked
GROUP BY station
