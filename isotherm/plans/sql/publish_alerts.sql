SELECT seq, station_id::VARCHAR AS record_key,
       to_json({station: station, location: location, type: type,
                date: replace(date::VARCHAR, ' ', 'T')})::VARCHAR AS record_value,
       ts, arrived_at
FROM derived_alerts
