SELECT type, min(temp) AS min_temp, first(temp_text ORDER BY temp, reading_seq) AS published_text
FROM pairs
WHERE type = 'red'
GROUP BY type
