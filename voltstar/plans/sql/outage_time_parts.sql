WITH v AS (SELECT outage_id, CAST(strptime(start_datetime, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS s FROM outage_log)
SELECT outage_id, CAST(year(s) AS INTEGER) AS year, CAST(month(s) AS INTEGER) AS month,
       CAST(hour(s) AS INTEGER) AS hour_of_day, dayname(s) AS day_of_week
FROM v
