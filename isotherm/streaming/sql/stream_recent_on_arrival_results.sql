WITH admitted AS (
    SELECT p.*
    FROM pairs p JOIN alerts a ON a.seq = p.alert_seq
    WHERE a.date > make_timestamp(epoch_us(a.arrived_at)) - INTERVAL 2 HOUR
)
SELECT 8 AS report, location AS group_key, max(temp) AS temp, count(*) AS pair_count
FROM admitted GROUP BY location
UNION ALL
SELECT 11, station, avg(temp), count(*) FROM admitted WHERE type = 'red' GROUP BY station
