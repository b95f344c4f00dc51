SELECT seq, ts, station_id::VARCHAR AS record_key, station, location, temp_text AS temperature,
       to_json({station: station, location: location, temperature: temp_text})::VARCHAR
           AS record_value
FROM derived_readings
