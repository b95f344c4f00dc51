SELECT id AS station_id, name AS station, location,
       name IS NOT NULL AND location IS NOT NULL AS usable,
       to_json({payload: {id: id, name: name, location: location}})::VARCHAR AS record_value
FROM stations
