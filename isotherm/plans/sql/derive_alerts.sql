SELECT * FROM derived_alerts
