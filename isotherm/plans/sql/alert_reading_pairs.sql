SELECT * EXCLUDE (temp_text, alert_ts) FROM pairs
