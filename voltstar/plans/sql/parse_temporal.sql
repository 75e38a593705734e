SELECT outage_id,
       CAST(strptime(start_datetime, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS start_datetime,
       CAST(strptime(end_datetime, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS end_datetime,
       CAST(strptime(start_datetime, '%Y-%m-%d %H:%M:%S') AS DATE) AS start_date
FROM outage_log
