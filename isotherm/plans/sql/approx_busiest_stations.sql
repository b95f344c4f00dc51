SELECT station_id, count(*) AS estimated_count, (sum(count(*)) OVER ())::BIGINT AS total_count
FROM readings
WHERE station_id IS NOT NULL
GROUP BY station_id
QUALIFY estimated_count >= 0.0015 * total_count
