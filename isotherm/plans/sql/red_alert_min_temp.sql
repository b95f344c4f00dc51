SELECT type, min(temp) AS min_temp FROM pairs WHERE type = 'red' GROUP BY type
