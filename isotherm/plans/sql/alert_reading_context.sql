WITH measured AS (SELECT *, abs(epoch_us(ts) - epoch_us(alert_ts)) AS distance FROM pairs)
SELECT a.seq AS alert_seq, a.station_id, a.type, count(reading_seq) AS pair_count,
       min(temp) AS min_temp, max(temp) AS max_temp, avg(temp) AS avg_temp,
       first(reading_seq ORDER BY distance, reading_seq) AS nearest_seq,
       first(temp ORDER BY distance, reading_seq) AS nearest_temp
FROM alerts a LEFT JOIN measured m ON m.alert_seq = a.seq
GROUP BY a.seq, a.station_id, a.type
