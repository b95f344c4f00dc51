SELECT r.station_id, r.station, r.location,
       CASE WHEN s.id IS NULL THEN 'unknown_id'
            WHEN r.station = s.name THEN 'location'
            WHEN r.location = s.location THEN 'name' ELSE 'both' END AS problem,
       count(*) AS reading_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM readings r LEFT JOIN stations s ON s.id = r.station_id
WHERE r.station_id IS NOT NULL AND (r.station = s.name AND r.location = s.location) IS NOT TRUE
GROUP BY ALL
