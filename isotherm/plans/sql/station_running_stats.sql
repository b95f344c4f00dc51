SELECT seq, station, count(*) OVER so_far AS reading_count, min(temp) OVER so_far AS min_temp,
       max(temp) OVER so_far AS max_temp, avg(temp) OVER so_far AS avg_temp
FROM readings
WINDOW so_far AS (PARTITION BY station ORDER BY seq)
