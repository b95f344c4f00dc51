SELECT type, count(*) AS alert_count FROM alerts GROUP BY type
