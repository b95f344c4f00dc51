SELECT seq, ts, station_id::VARCHAR AS record_key, station, location, type, date,
       to_json({station: station, location: location, type: type,
                date: replace(date::VARCHAR, ' ', 'T')})::VARCHAR AS record_value
FROM derived_alerts
