SELECT DISTINCT station_id, ts,
       EXISTS (FROM readings r WHERE r.station_id = f.station_id AND r.ts = f.ts) AS has_reading,
       EXISTS (FROM alerts a WHERE a.station_id = f.station_id AND a.ts = f.ts) AS has_alert
FROM feed f
WHERE NOT (has_reading AND has_alert)
