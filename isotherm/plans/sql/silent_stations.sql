SELECT s.id AS station_id, s.name AS station, s.location, max(r.ts) AS last_ts
FROM stations s LEFT JOIN readings r ON r.station_id = s.id
GROUP BY s.id, s.name, s.location
HAVING last_ts IS NULL OR last_ts <= TIMESTAMPTZ '2024-01-30 00:00:00+00'
