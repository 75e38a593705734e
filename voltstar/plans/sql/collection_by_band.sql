WITH {{_clean_consumption}}, {{_disco_keys}}, {{_consumption_fact}},
agg AS (
  SELECT b.band_name, CAST(sum(f.revenue_ngn_millions) AS DOUBLE) AS gross_revenue_ngn_m,
         CAST(sum(f.revenue_collected_ngn_m) AS DOUBLE) AS collected_revenue_ngn_m
  FROM consumption_fact f LEFT JOIN band_dim b USING (band_key)
  GROUP BY b.band_name
)
SELECT band_name, gross_revenue_ngn_m, collected_revenue_ngn_m,
       100 * collected_revenue_ngn_m / nullif(gross_revenue_ngn_m, 0) AS collection_rate_pct
FROM agg
