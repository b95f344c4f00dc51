WITH deliveries AS (SELECT seq, count(*) AS copies FROM station_feed GROUP BY seq),
marked AS (
    SELECT r.*, coalesce(copies, 1) AS copies,
           r.seq > min(r.seq) OVER (PARTITION BY source, record_key, record_value, ts) AS is_resent
    FROM checked_records r LEFT JOIN deliveries d ON d.seq = r.seq AND source = 'station_feed'
)
SELECT source, make_timestamp(epoch_us(arrived_at))::DATE AS day, sum(copies)::BIGINT AS row_count,
       count(*) AS record_count, count(reason) AS rejected_count,
       count(*) FILTER (is_resent) AS resent_count
FROM marked
GROUP BY ALL
