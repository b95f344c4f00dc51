-- Holds when the backlog is read as one micro-batch. Otherwise late records' pairs may be missing.
SELECT alert_seq, reading_seq, station_id, station, location, temp, type FROM pairs
