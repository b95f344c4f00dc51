SELECT location, count(*) AS reading_count FROM readings GROUP BY location
