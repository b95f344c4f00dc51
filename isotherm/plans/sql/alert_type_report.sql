SELECT a.type, count(DISTINCT a.seq) AS alert_count,
       count(DISTINCT a.seq) FILTER (a.is_recent) AS recent_count,
       count(DISTINCT p.alert_seq) AS matched_count, count(p.alert_seq) AS pair_count,
       min(p.temp) AS min_temp, max(p.temp) AS max_temp, avg(p.temp) AS avg_temp
FROM alerts a LEFT JOIN pairs p ON p.alert_seq = a.seq
GROUP BY a.type
