SELECT seq, ts, station_id, station, location, type
FROM alerts
WHERE seq NOT IN (SELECT alert_seq FROM pairs)
