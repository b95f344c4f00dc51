SELECT alert_seq, reading_seq, station_id, station, location, temp, type,
       a.seconds >= 21 AS alert_late, r.seconds >= 21 AS reading_late
FROM pairs
JOIN lags a ON a.source = 'alert_records' AND a.seq = alert_seq
JOIN lags r ON r.source = 'reading_records' AND r.seq = reading_seq
WHERE alert_late OR reading_late
