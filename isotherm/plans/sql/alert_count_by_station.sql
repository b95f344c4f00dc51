SELECT station, count(*) AS alert_count FROM alerts GROUP BY station
