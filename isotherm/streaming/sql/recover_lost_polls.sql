WITH polls AS (SELECT min(seq) AS seq FROM feed GROUP BY station_id, ts),
mended_readings AS (
    SELECT * FROM readings
    UNION ALL BY NAME
    SELECT * FROM derived_readings SEMI JOIN polls USING (seq)
    ANTI JOIN readings USING (station_id, ts)
),
mended_alerts AS (
    SELECT * FROM alerts
    UNION ALL BY NAME
    SELECT * FROM derived_alerts SEMI JOIN polls USING (seq)
    ANTI JOIN alerts USING (station_id, ts)
)
SELECT * FROM (
    WITH readings AS (SELECT * FROM mended_readings),
    alerts AS (SELECT * FROM mended_alerts)
    SELECT * FROM (
        -- include all_figures
    )
)
