SELECT * FROM derived_readings
