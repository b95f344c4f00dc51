WITH newest AS (
    SELECT * FROM feed
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY ts DESC, seq DESC) = 1
)
SELECT coalesce(f.station_id, s.id) AS station_id, coalesce(f.station, s.name) AS station,
       coalesce(f.location, s.location) AS location,
       CASE WHEN s.id IS NULL THEN 'inserted'
            WHEN f.station_id IS NULL OR (f.station = s.name AND f.location = s.location)
            THEN 'unchanged' ELSE 'updated' END AS action
FROM stations s FULL JOIN newest f ON f.station_id = s.id
