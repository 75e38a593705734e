WITH {{_latest_outages}}, outage_source AS (SELECT * FROM latest_outages), {{_clean_outages}},
{{_disco_keys}}, {{_outage_fact}},
days AS (
  SELECT k.disco_name, CAST(f.start_datetime AS DATE) AS event_date, CAST(sum(f.saidi_minutes) AS DOUBLE) AS customer_minutes, count(*) AS outages
  FROM outage_fact f JOIN disco_dim k USING (disco_key) GROUP BY ALL
),
usual AS (
  SELECT disco_name, exp(avg(ln(customer_minutes)) + 2.5 * stddev_samp(ln(customer_minutes))) AS threshold_minutes
  FROM days WHERE customer_minutes > 0 GROUP BY disco_name
),
years AS (SELECT disco_name, year(event_date) AS y, sum(customer_minutes) AS total FROM days GROUP BY ALL)
SELECT d.disco_name, event_date, customer_minutes, threshold_minutes, outages, 100 * customer_minutes / total AS year_share_pct
FROM days d JOIN usual USING (disco_name) JOIN years y ON y.disco_name = d.disco_name AND y.y = year(event_date)
WHERE customer_minutes > threshold_minutes
