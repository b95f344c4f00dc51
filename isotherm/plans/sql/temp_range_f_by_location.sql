SELECT location, min(temp) * 9 / 5 + 32 AS min_f, max(temp) * 9 / 5 + 32 AS max_f
FROM readings
GROUP BY location
