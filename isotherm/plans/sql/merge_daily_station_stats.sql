SELECT station, make_timestamp(epoch_us(ts))::DATE AS day, count(*) AS reading_count,
       min(temp) AS min_temp, max(temp) AS max_temp, avg(temp) AS avg_temp,
       max(CASE WHEN arrived_at < TIMESTAMPTZ '2024-01-11 00:00:00+00' THEN 1
                WHEN arrived_at < TIMESTAMPTZ '2024-01-21 00:00:00+00' THEN 2
                ELSE 3 END) AS last_load
FROM readings
GROUP BY ALL
