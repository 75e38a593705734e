-- At every start and every first of a month, the outages under way.
WITH {{_latest_outages}}, outage_source AS (SELECT * FROM latest_outages), {{_clean_outages}},
{{_disco_keys}}, {{_outage_fact}},
spans AS (
  SELECT k.disco_name, f.customers_affected AS customers, f.start_datetime AS b,
         f.start_datetime + to_seconds(CAST(least(f.duration_hours, 72) * 3600 AS BIGINT)) AS e
  FROM outage_fact f JOIN disco_dim k USING (disco_key) WHERE f.duration_hours > 0 AND f.customers_affected IS NOT NULL
),
moments AS (
  SELECT DISTINCT disco_name, b AS t FROM spans
  UNION SELECT DISTINCT disco_name, date_trunc('month', e) FROM spans WHERE date_trunc('month', e) > b AND date_trunc('month', e) < e
),
totals AS (
  SELECT m.disco_name, m.t, sum(s.customers) AS customers, count(*) AS outages
  FROM moments m JOIN spans s ON s.disco_name = m.disco_name AND s.b <= m.t AND s.e > m.t GROUP BY ALL
)
SELECT disco_name, CAST(date_trunc('month', t) AS DATE) AS month, CAST(customers AS BIGINT) AS peak_customers, t AS peak_at, outages AS open_outages
FROM totals WHERE t >= TIMESTAMP '2019-01-01' AND t < TIMESTAMP '2025-01-01'
QUALIFY row_number() OVER (PARTITION BY disco_name, date_trunc('month', t) ORDER BY customers DESC, t) = 1
