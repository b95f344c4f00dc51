SELECT station, min(temp) AS min_temp, max(temp) AS max_temp FROM readings GROUP BY station
