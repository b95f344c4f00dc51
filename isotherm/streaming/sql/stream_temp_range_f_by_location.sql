SELECT location, min(temp) * 9 / 5 + 32 AS min_f, max(temp) * 9 / 5 + 32 AS max_f,
       min(temp)::FLOAT * 9::FLOAT / 5::FLOAT + 32::FLOAT AS published_min_f,
       max(temp)::FLOAT * 9::FLOAT / 5::FLOAT + 32::FLOAT AS published_max_f
FROM readings
GROUP BY location
