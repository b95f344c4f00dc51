SELECT seq, ts, station_id, station, location, temp, temp_text FROM readings
