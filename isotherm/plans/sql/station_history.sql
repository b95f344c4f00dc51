WITH marked AS (
    SELECT *, station IS DISTINCT FROM lag(station) OVER polls
              OR location IS DISTINCT FROM lag(location) OVER polls AS changed
    FROM feed
    WINDOW polls AS (PARTITION BY station_id ORDER BY ts, seq)
),
numbered AS (
    SELECT *, (count_if(changed) OVER (PARTITION BY station_id ORDER BY ts, seq))::INT AS version
    FROM marked
)
SELECT station_id, version, station, location, min(ts) AS valid_from,
       lead(min(ts)) OVER (PARTITION BY station_id ORDER BY version) AS valid_to,
       count(*) AS record_count
FROM numbered
GROUP BY station_id, version, station, location
