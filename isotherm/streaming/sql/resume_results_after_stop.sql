WITH at_the_stop AS (
    WITH readings AS (
        SELECT * FROM checked_readings
        WHERE reason IS NULL AND arrived_at < TIMESTAMPTZ '2024-01-16 00:00:00+00'
    ),
    alerts AS (
        SELECT * FROM checked_alerts
        WHERE reason IS NULL AND arrived_at < TIMESTAMPTZ '2024-01-16 00:00:00+00'
    )
    SELECT * FROM (
        -- include all_figures
    )
),
at_the_end AS (
    -- include all_figures
)
SELECT 1 AS run, * FROM at_the_stop
UNION ALL SELECT 2, * FROM at_the_end
