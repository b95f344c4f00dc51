WITH matches AS (
    SELECT r.station, r.location, r.temp, a.type, a.date > TIMESTAMP '2024-01-24' AS is_recent
    FROM alerts a
    JOIN readings r
      ON a.station_id = r.station_id AND abs(epoch_us(a.ts) - epoch_us(r.ts)) <= 3600000000
)
SELECT 7 AS report, station AS group_key, min(temp) AS temp, count(*) AS pair_count
FROM matches WHERE type = 'red' GROUP BY station
UNION ALL SELECT 8, location, max(temp), count(*) FROM matches WHERE is_recent GROUP BY location
UNION ALL SELECT 9, type, min(temp), count(*) FROM matches WHERE type = 'red' GROUP BY type
UNION ALL SELECT 11, station, avg(temp), count(*)
          FROM matches WHERE type = 'red' AND is_recent GROUP BY station
