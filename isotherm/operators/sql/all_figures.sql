-- All eleven reports in long form, over whatever readings and alerts mean at this point.
WITH matches AS (
    SELECT r.station, r.location, r.temp, r.temp_text, r.seq, a.type,
           a.date > TIMESTAMP '2024-01-30 22:00:00' AS is_recent
    FROM alerts a
    JOIN readings r
      ON a.station_id = r.station_id AND abs(epoch_us(a.ts) - epoch_us(r.ts)) <= 10000000
)
SELECT 1 AS report, station AS group_key, 'count' AS field, count(*) AS n, NULL::DOUBLE AS temp
FROM readings GROUP BY station
UNION ALL SELECT 2, location, 'count', count(*), NULL FROM readings GROUP BY location
UNION ALL SELECT 3, station, 'minTemp', NULL, min(temp) FROM readings GROUP BY station
UNION ALL SELECT 3, station, 'maxTemp', NULL, max(temp) FROM readings GROUP BY station
UNION ALL SELECT 4, location, 'minTemperature', NULL, min(temp) * 9 / 5 + 32
          FROM readings GROUP BY location
UNION ALL SELECT 4, location, 'maxTemperature', NULL, max(temp) * 9 / 5 + 32
          FROM readings GROUP BY location
UNION ALL SELECT 5, station, 'count', count(*), NULL FROM alerts GROUP BY station
UNION ALL SELECT 6, type, 'count', count(*), NULL FROM alerts GROUP BY type
UNION ALL SELECT 7, station, 'minTemperature', NULL, min(temp)
          FROM matches WHERE type = 'red' GROUP BY station
UNION ALL SELECT 8, location, 'maxTemp', NULL, max(temp)
          FROM matches WHERE is_recent GROUP BY location
UNION ALL SELECT 9, type, 'minTemp', NULL, min(temp) FROM matches WHERE type = 'red' GROUP BY type
UNION ALL SELECT 10, station, 'averageTemp', NULL, avg(temp) FROM readings GROUP BY station
UNION ALL SELECT 11, station, 'averageTemp', NULL, avg(temp)
          FROM matches WHERE type = 'red' AND is_recent GROUP BY station
