WITH peaks AS (
    SELECT location, station, max(temp) AS max_temp, first(ts ORDER BY temp DESC, ts) AS peak_ts
    FROM working_readings
    GROUP BY location, station
)
SELECT location,
       (row_number() OVER (PARTITION BY location ORDER BY max_temp DESC, peak_ts, station))::INT
           AS position,
       station, max_temp, peak_ts
FROM peaks
QUALIFY position <= 3
