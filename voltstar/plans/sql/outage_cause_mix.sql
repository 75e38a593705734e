WITH {{_latest_outages}}, outage_source AS (SELECT * FROM latest_outages), {{_clean_outages}},
{{_disco_keys}}, {{_outage_fact}},
groups AS (
  SELECT k.disco_name, d.year, f.cause_grouped AS cause_group, count(*) AS outages,
         CAST(sum(f.saidi_minutes) AS DOUBLE) AS total_customer_minutes,
         CAST(sum(f.customers_affected) AS BIGINT) AS total_customers_affected,
         CAST(avg(f.duration_hours) AS DOUBLE) AS avg_duration_hours
  FROM outage_fact f JOIN date_dim d USING (date_key) JOIN disco_dim k USING (disco_key)
  GROUP BY k.disco_name, d.year, f.cause_grouped
)
SELECT *, total_customer_minutes
         / nullif(sum(total_customer_minutes) OVER (PARTITION BY disco_name, year), 0) * 100
         AS share_customer_minutes_pct
FROM groups
