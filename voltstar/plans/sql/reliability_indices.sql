WITH {{_clean_consumption}}, {{_latest_outages}}, outage_source AS (SELECT * FROM latest_outages), {{_clean_outages}},
{{_disco_keys}}, {{_consumption_fact}}, {{_outage_fact}},
monthly AS (
  SELECT k.disco_name, d.year, d.full_date, sum(f.customer_count) AS total_customers
  FROM consumption_fact f JOIN date_dim d USING (date_key) JOIN disco_dim k USING (disco_key)
  GROUP BY k.disco_name, d.year, d.full_date
),
served AS (
  SELECT disco_name, year, CAST(sum(total_customers) AS DOUBLE) / count(total_customers) AS customers_served
  FROM monthly GROUP BY disco_name, year
),
outs AS (
  SELECT k.disco_name, d.year, CAST(sum(f.saidi_minutes) AS DOUBLE) AS total_customer_minutes,
         CAST(sum(f.customers_affected) AS BIGINT) AS total_customers_affected
  FROM outage_fact f JOIN date_dim d USING (date_key) JOIN disco_dim k USING (disco_key)
  GROUP BY k.disco_name, d.year
)
SELECT o.disco_name, CAST(o.year AS SMALLINT) AS year, o.total_customer_minutes, o.total_customers_affected,
       s.customers_served,
       o.total_customer_minutes / nullif(s.customers_served, 0) AS saidi,
       CAST(o.total_customers_affected AS DOUBLE) / nullif(s.customers_served, 0) AS saifi
FROM outs o LEFT JOIN served s USING (disco_name, year)
