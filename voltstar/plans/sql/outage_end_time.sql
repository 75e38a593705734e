WITH v AS (
  SELECT outage_id, CAST(strptime(start_datetime, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS s,
         CASE WHEN duration_hours > 72 THEN 72.0 ELSE duration_hours END AS d
  FROM outage_log
)
SELECT outage_id, d AS duration_capped,
       s + to_seconds(CAST(floor(CAST(round_even(d * 3600000000, 0) AS BIGINT) / 1000000) AS BIGINT)) AS end_calc
FROM v
