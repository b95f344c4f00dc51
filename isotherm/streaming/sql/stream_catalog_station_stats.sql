SELECT r.station_id, s.id IS NOT NULL AS in_catalog, s.name AS station, s.location,
       count(*) AS reading_count, min(temp) AS min_temp, max(temp) AS max_temp,
       avg(temp) AS avg_temp
FROM readings r LEFT JOIN stations s ON s.id = r.station_id
WHERE r.station_id IS NOT NULL
GROUP BY ALL
