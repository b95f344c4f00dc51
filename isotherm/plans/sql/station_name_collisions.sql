SELECT station, station_id, count(*) OVER (PARTITION BY station) AS id_count,
       count(*) AS reading_count, avg(temp) AS avg_temp
FROM readings
WHERE station_id IS NOT NULL
GROUP BY station, station_id
QUALIFY id_count > 1
