SELECT location, count(*) AS reading_count, count(DISTINCT station_id) AS station_count,
       min(temp) * 9 / 5 + 32 AS min_f, max(temp) * 9 / 5 + 32 AS max_f,
       max(temp) FILTER (seq IN (SELECT reading_seq FROM pairs WHERE is_recent)) AS recent_max_temp
FROM readings
GROUP BY location
