WITH figures AS (
    -- include all_figures
),
floats AS (
    SELECT 4 AS report, location AS group_key, 'minTemperature' AS field,
           min(temp)::FLOAT * 9::FLOAT / 5::FLOAT + 32::FLOAT AS as_float
    FROM readings GROUP BY location
    UNION ALL
    SELECT 4, location, 'maxTemperature', max(temp)::FLOAT * 9::FLOAT / 5::FLOAT + 32::FLOAT
    FROM readings GROUP BY location
),
winners AS (
    SELECT 7 AS report, station AS group_key, first(temp_text ORDER BY temp, reading_seq) AS as_sent
    FROM pairs WHERE type = 'red' GROUP BY station
    UNION ALL
    SELECT 8, location, first(temp_text ORDER BY temp DESC, reading_seq)
    FROM pairs WHERE is_recent GROUP BY location
    UNION ALL
    SELECT 9, type, first(temp_text ORDER BY temp, reading_seq)
    FROM pairs WHERE type = 'red' GROUP BY type
),
-- Numbers are written as on the JVM: in the form 1.0E7 if below 0.001 or from ten million up.
printed AS (
    SELECT *,
           coalesce(as_float::VARCHAR, temp::VARCHAR) AS shortest,
           shortest::DOUBLE AS number,
           trim(regexp_replace(shortest, 'e.*|[-.]', '', 'g'), '0') AS digits,
           printf('%.' || greatest(length(digits) - 1, 0) || 'e', number) AS scientific,
           CASE WHEN number = 0 OR (abs(number) >= 1e-3 AND abs(number) < 1e7) THEN shortest
                ELSE split_part(scientific, 'e', 1) || if(length(digits) = 1, '.0E', 'E')
                     || split_part(scientific, 'e', 2)::INT END AS as_printed
    FROM figures LEFT JOIN floats USING (report, group_key, field)
),
members AS (
    SELECT *,
           CASE WHEN report IN (2, 4, 8) THEN 'location'
                WHEN report = 6 THEN 'type' ELSE 'station' END AS group_field,
           if(field = 'count', to_json(n), to_json(coalesce(as_sent, as_printed))) AS value
    FROM printed LEFT JOIN winners USING (report, group_key)
)
SELECT 'results-requirement-' || report AS topic, group_key AS record_key, field,
       coalesce(temp, n) AS figure,
       if(report = 9, json_object(field, value),
          json_object(group_field, group_key, field, value))::VARCHAR AS record_value
FROM members
