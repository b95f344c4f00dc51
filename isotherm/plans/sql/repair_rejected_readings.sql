SELECT r.seq, r.ts, r.station_id, coalesce(r.station, s.name) AS station,
       coalesce(r.location, s.location) AS location, r.temp
FROM checked_readings r JOIN stations s ON s.id = r.station_id
WHERE r.reason = 'missing_field' AND isfinite(r.temp)
  AND coalesce(r.station, s.name) IS NOT NULL AND coalesce(r.location, s.location) IS NOT NULL
