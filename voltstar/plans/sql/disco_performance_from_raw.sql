WITH {{_clean_consumption}}, {{_disco_keys}}, {{_consumption_fact}}
SELECT d.full_date, CAST(d.year AS INTEGER) AS year, d.month_name, d.quarter_label, k.disco_name, k.region,
       CAST(sum(f.energy_injected_mwh) AS DOUBLE) AS total_energy_injected_mwh,
       CAST(sum(f.energy_billed_mwh) AS DOUBLE) AS total_energy_billed_mwh,
       CAST(sum(f.loss_rate_pct) AS DOUBLE) / count(f.loss_rate_pct) AS avg_loss_rate_pct,
       CAST(sum(f.revenue_ngn_millions) AS DOUBLE) AS gross_revenue_ngn_m,
       CAST(sum(f.revenue_collected_ngn_m) AS DOUBLE) AS collected_revenue_ngn_m,
       CAST(sum(f.collection_efficiency_pct) AS DOUBLE) / count(f.collection_efficiency_pct) AS avg_collection_efficiency,
       CAST(sum(f.customer_count) AS BIGINT) AS total_customers,
       CAST(sum(f.hours_of_supply) AS DOUBLE) / count(f.hours_of_supply) AS avg_hours_of_supply
FROM consumption_fact f JOIN date_dim d USING (date_key) JOIN disco_dim k USING (disco_key)
GROUP BY d.full_date, d.year, d.month_name, d.quarter_label, k.disco_name, k.region
