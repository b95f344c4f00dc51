SELECT location, max(temp) AS max_temp FROM pairs WHERE is_recent GROUP BY location
