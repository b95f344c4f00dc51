WITH decisive AS (
    SELECT * FROM alerts QUALIFY seq = max(seq) OVER (PARTITION BY station_id, ts)
)
SELECT r.seq AS reading_seq, r.station_id, r.ts, r.temp,
       a.seq AS alert_seq, a.ts AS alert_ts, a.type
FROM readings r ASOF LEFT JOIN decisive a ON a.station_id = r.station_id AND a.ts <= r.ts
