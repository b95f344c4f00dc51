SELECT seq, station_id, ts, count(*) OVER span AS reading_count, avg(temp) OVER span AS avg_temp
FROM readings
WHERE station_id IS NOT NULL
WINDOW span AS (
    PARTITION BY station_id ORDER BY epoch_us(ts)
    RANGE BETWEEN 7199999999 PRECEDING AND CURRENT ROW)
