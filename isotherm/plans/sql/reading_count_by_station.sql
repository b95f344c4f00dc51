SELECT station, count(*) AS reading_count FROM readings GROUP BY station
