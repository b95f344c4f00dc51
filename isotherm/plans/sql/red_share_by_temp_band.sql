SELECT CASE WHEN temp < -10 THEN -15 WHEN temp >= 55 THEN 55
            ELSE floor(temp / 5) * 5 END::INT AS band_start,
       count(*) AS pair_count, count(*) FILTER (type = 'red') AS red_count,
       red_count / pair_count AS red_share
FROM pairs
GROUP BY band_start
