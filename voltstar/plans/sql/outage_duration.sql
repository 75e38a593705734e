WITH v AS (
  SELECT outage_id, duration_hours,
         CAST(strptime(start_datetime, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS s,
         CAST(strptime(end_datetime, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS e
  FROM outage_log
)
SELECT outage_id, duration_hours,
       round_even(CAST(epoch_us(e) - epoch_us(s) AS DOUBLE) / 3600000000 * 100, 0) / 100 AS duration_hours_calc
FROM v
