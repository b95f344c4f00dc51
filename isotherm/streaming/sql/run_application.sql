WITH readings AS (SELECT * FROM derived_readings),
alerts AS (SELECT * FROM derived_alerts)
SELECT * FROM (
    -- include all_figures
)
