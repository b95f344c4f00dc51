SELECT DISTINCT station_id, ts, station, location, temp_text, temp FROM readings
