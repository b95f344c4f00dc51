WITH in_force AS (
    SELECT location, type, ts AS since,
           lead(ts) OVER (PARTITION BY station_id ORDER BY ts, seq) AS until
    FROM alerts
    WHERE station_id IS NOT NULL
),
instants AS (
    SELECT location, since AS ts FROM in_force
    UNION SELECT location, until FROM in_force WHERE until IS NOT NULL
),
levels AS (
    SELECT i.location, i.ts, count(r.since) AS on_red
    FROM instants i
    LEFT JOIN (SELECT * FROM in_force WHERE type = 'red') r
      ON r.location = i.location AND r.since <= i.ts AND coalesce(r.until, 'infinity') > i.ts
    GROUP BY ALL
),
periods AS (
    SELECT *, min(ts) FILTER (on_red < 2) OVER (PARTITION BY location ORDER BY ts DESC) AS end_ts
    FROM levels
)
SELECT location, min(ts) AS start_ts, end_ts, max(on_red) AS peak_stations,
       first(ts ORDER BY on_red DESC, ts) AS peak_ts
FROM periods
WHERE on_red >= 2
GROUP BY location, end_ts
