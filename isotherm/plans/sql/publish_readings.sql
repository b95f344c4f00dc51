SELECT seq, station_id::VARCHAR AS record_key,
       to_json({station: station, location: location, temperature: temp_text})::VARCHAR
           AS record_value,
       ts, arrived_at
FROM derived_readings
