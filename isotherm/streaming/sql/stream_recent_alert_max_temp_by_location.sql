SELECT location, max(temp) AS max_temp,
       first(temp_text ORDER BY temp DESC, reading_seq) AS published_text
FROM pairs
WHERE is_recent
GROUP BY location
