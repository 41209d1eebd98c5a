SELECT * EXCLUDE (date_insert), min(date_insert) AS date_insert, count(*) AS copies
FROM loaded_requests
GROUP BY ALL
