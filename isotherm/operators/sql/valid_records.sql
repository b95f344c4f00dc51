-- The raw topics checked and typed, and the relations that many results build on.
WITH raw_records AS (
    SELECT 'station_feed' AS source, * FROM (SELECT DISTINCT * FROM station_feed)
    UNION ALL BY NAME SELECT 'reading_records' AS source, * FROM reading_records
    UNION ALL BY NAME SELECT 'alert_records' AS source, * FROM alert_records
),
raw_objects AS NOT MATERIALIZED (
    SELECT *,
           CASE WHEN json_valid(record_value) AND regexp_matches(record_value, '^\s*\{')
                THEN record_value END AS object,
           CASE WHEN regexp_full_match(record_key, '-?[0-9]+')
                THEN try_cast(record_key AS BIGINT) END AS key_id
    FROM raw_records
),
checked_readings AS (
    SELECT *,
           key_id AS station_id,
           object ->> 'station' AS station,
           object ->> 'location' AS location,
           CASE WHEN json_type(object, 'temperature') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN regexp_extract(object, '"temperature"\s*:\s*([-+.0-9eE]+)', 1)
                ELSE object ->> 'temperature' END AS temp_text,
           replace(trim(temp_text, ' '), ',', '.') AS digits,
           CASE WHEN regexp_full_match(digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN try_cast(digits AS DOUBLE) + 0 END AS temp,
           CASE WHEN object IS NULL THEN 'bad_json'
                WHEN station IS NULL OR location IS NULL OR temp_text IS NULL THEN 'missing_field'
                WHEN record_key IS NOT NULL AND key_id IS NULL THEN 'bad_id'
                WHEN temp IS NULL OR NOT isfinite(temp) THEN 'bad_temperature' END AS reason
    FROM raw_objects
    WHERE source = 'reading_records'
),
checked_alerts AS (
    SELECT *,
           key_id AS station_id,
           object ->> 'station' AS station,
           object ->> 'location' AS location,
           object ->> 'type' AS type,
           object ->> 'date' AS date_text,
           CASE WHEN regexp_full_match(
                    date_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?')
                THEN try_cast(if(length(date_text) = 16, date_text || ':00', left(date_text, 26))
                              AS TIMESTAMP) END AS date,
           CASE WHEN object IS NULL THEN 'bad_json'
                WHEN station IS NULL OR location IS NULL OR type IS NULL OR date_text IS NULL
                THEN 'missing_field'
                WHEN record_key IS NOT NULL AND key_id IS NULL THEN 'bad_id'
                WHEN date IS NULL THEN 'bad_date' END AS reason
    FROM raw_objects
    WHERE source = 'alert_records'
),
checked_feed AS (
    SELECT *,
           CASE WHEN json_type(object, '$.payload.id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(object ->> '$.payload.id' AS BIGINT) END AS station_id,
           object ->> '$.payload.name' AS station,
           object ->> '$.payload.location' AS location,
           CASE WHEN object IS NULL THEN 'bad_json'
                WHEN (object ->> '$.payload.id') IS NULL OR station IS NULL OR location IS NULL
                THEN 'missing_field'
                WHEN station_id IS NULL THEN 'bad_id' END AS reason
    FROM raw_objects
    WHERE source = 'station_feed'
),
checked_records AS (
    SELECT * FROM checked_feed
    UNION ALL BY NAME SELECT * FROM checked_readings
    UNION ALL BY NAME SELECT * FROM checked_alerts
),
feed AS (SELECT * FROM checked_feed WHERE reason IS NULL),
readings AS (SELECT * FROM checked_readings WHERE reason IS NULL),
working_readings AS (SELECT * FROM readings WHERE temp BETWEEN -10 AND 51),
alerts AS (
    SELECT *, date > TIMESTAMP '2024-01-30 22:00:00' AS is_recent
    FROM checked_alerts
    WHERE reason IS NULL
),
pairs AS (
    SELECT a.seq AS alert_seq, r.seq AS reading_seq, r.station_id, r.station, r.location, r.temp,
           r.temp_text, a.type, r.ts, a.ts AS alert_ts, a.date, a.is_recent
    FROM alerts a
    JOIN readings r
      ON a.station_id = r.station_id AND abs(epoch_us(a.ts) - epoch_us(r.ts)) <= 10000000
),
derived_readings AS (
    SELECT seq, ts, arrived_at, station_id, station, location,
           printf('%.1f', sensor_temp)::DOUBLE + 0 AS temp,
           printf('%.1f', sensor_temp) AS temp_text
    FROM feed
    WHERE isfinite(sensor_temp)
),
derived_alerts AS (
    SELECT seq, ts, arrived_at, station_id, station, location,
           sensor_state AS type, make_timestamp(epoch_us(arrived_at)) AS date
    FROM feed
    WHERE sensor_state IS NOT NULL
),
lags AS (
    SELECT source, seq,
           greatest(0, max(epoch_us(ts)) OVER earlier - epoch_us(ts)) / 1e6 AS seconds
    FROM raw_records
    WHERE source != 'station_feed'
    WINDOW earlier AS (
        PARTITION BY source ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
