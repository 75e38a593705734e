WITH {{_disco_keys}},
filed AS (
  SELECT 'energy' AS feed, CAST(return_id AS VARCHAR) AS id, disco, try_cast(record_date AS DATE) AS day, submitted_at AS received FROM energy_returns
  UNION ALL
  SELECT 'outages', outage_id, disco, CAST(try_cast(start_datetime AS TIMESTAMP) AS DATE), logged_at FROM outage_log
),
due AS (
  SELECT 'energy' AS feed, CAST(return_id AS VARCHAR) AS id, max(CAST(due_date AS DATE)) AS due FROM return_deadlines GROUP BY return_id
  UNION ALL
  SELECT 'outages', outage_id, max(CAST(due_date AS DATE)) FROM outage_deadlines GROUP BY outage_id
),
filings AS (
  SELECT f.feed, f.id, k.disco_name, CAST(date_trunc('month', f.day) AS DATE) AS month, CAST(min(f.received) AS DATE) AS received
  FROM filed f LEFT JOIN disco_dim k ON f.disco = k.disco_name GROUP BY ALL
)
SELECT feed, disco_name, month, count(due) AS filings, count(*) FILTER (WHERE received > due) AS late_filings,
       100.0 * count(*) FILTER (WHERE received > due) / nullif(count(due), 0) AS late_pct, count(*) - count(due) AS no_due_date
FROM filings LEFT JOIN due USING (feed, id) GROUP BY feed, disco_name, month
