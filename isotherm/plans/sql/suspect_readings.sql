SELECT seq, station_id, ts, temp, 'out_of_range' AS flag
FROM readings
WHERE temp < -10 OR temp > 51
UNION ALL
SELECT seq, station_id, ts, temp, 'spike'
FROM (
    SELECT *, round(temp - lag(temp) OVER in_order, 6) AS rise,
           round(temp - lead(temp) OVER in_order, 6) AS fall,
           epoch_us(ts) - epoch_us(lag(ts) OVER in_order) AS since,
           epoch_us(lead(ts) OVER in_order) - epoch_us(ts) AS until_next
    FROM working_readings
    WHERE station_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY station_id ORDER BY ts, seq)
)
WHERE since <= 3600e6 AND until_next <= 3600e6
  AND ((rise > 10 AND fall > 10) OR (rise < -10 AND fall < -10))
