SELECT seq, ts, station_id, station, location, type, date FROM alerts
