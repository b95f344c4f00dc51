WITH marked AS (
    SELECT *, seq IN (SELECT reading_seq FROM pairs WHERE type = 'red') AS exposed FROM readings
)
SELECT station,
       count(*) FILTER (exposed) AS exposed_count,
       avg(temp) FILTER (exposed) AS exposed_avg_temp,
       count(*) FILTER (NOT exposed) AS other_count,
       avg(temp) FILTER (NOT exposed) AS other_avg_temp
FROM marked
GROUP BY station
