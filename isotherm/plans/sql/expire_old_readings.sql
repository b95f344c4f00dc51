SELECT 'daily' AS tier, NULL::BIGINT AS seq, date_trunc('day', ts) AS ts, station_id, station,
       location, count(*) AS reading_count, min(temp) AS min_temp, max(temp) AS max_temp,
       avg(temp) AS avg_temp
FROM readings
WHERE ts < TIMESTAMPTZ '2024-01-24 00:00:00+00'
GROUP BY ALL
UNION ALL
SELECT 'raw', seq, ts, station_id, station, location, 1, temp, temp, temp
FROM readings
WHERE ts >= TIMESTAMPTZ '2024-01-24 00:00:00+00'
