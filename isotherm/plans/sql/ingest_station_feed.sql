SELECT seq, ts, station_id, station, location FROM feed
