SELECT station_id, count(*) AS reading_count, avg(temp) AS avg_temp,
       CASE WHEN epoch_us(max(ts)) - epoch_us(min(ts)) >= 86400e6
            THEN regr_slope(temp, epoch_us(ts) / 86400e6) END AS slope_per_day
FROM working_readings
WHERE station_id IS NOT NULL
GROUP BY station_id
