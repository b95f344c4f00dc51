SELECT station, avg(temp) AS avg_temp FROM readings GROUP BY station
