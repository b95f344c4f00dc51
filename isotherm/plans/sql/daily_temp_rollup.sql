SELECT CASE WHEN station IS NOT NULL THEN 'station' WHEN location IS NOT NULL THEN 'location'
            WHEN day IS NOT NULL THEN 'day' ELSE 'total' END AS level,
       day, location, station, count(*) AS reading_count, min(temp) AS min_temp,
       max(temp) AS max_temp, avg(temp) AS avg_temp
FROM (SELECT *, make_timestamp(epoch_us(ts))::DATE AS day FROM readings)
GROUP BY ROLLUP (day, location, station)
HAVING count(*) > 0
