SELECT source,
       CASE WHEN seconds = 0 THEN 'in_order' WHEN seconds < 21 THEN 'under_21s'
            WHEN seconds < 3600 THEN 'under_1h' WHEN seconds < 86400 THEN 'under_1d'
            ELSE 'longer' END AS band,
       count(*) AS record_count, max(seconds) AS max_lag_seconds
FROM lags
GROUP BY ALL
