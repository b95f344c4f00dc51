SELECT station, avg(temp) AS avg_temp FROM pairs WHERE type = 'red' AND is_recent GROUP BY station
