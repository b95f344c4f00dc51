WITH newest AS (
    SELECT * FROM (SELECT * FROM readings UNION ALL BY NAME SELECT * FROM alerts)
    WHERE station_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source, station_id ORDER BY ts DESC, seq DESC) = 1
)
SELECT station_id, r.station, r.location, r.temp, r.ts AS reading_ts, a.type, a.ts AS alert_ts
FROM (FROM newest WHERE source = 'reading_records') r
FULL JOIN (FROM newest WHERE source = 'alert_records') a USING (station_id)
