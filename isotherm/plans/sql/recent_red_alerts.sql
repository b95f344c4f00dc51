SELECT seq, ts, station_id, station, location, date FROM alerts WHERE type = 'red' AND is_recent
