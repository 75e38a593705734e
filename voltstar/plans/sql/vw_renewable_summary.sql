WITH {{_clean_renewable}}, {{_disco_keys}}, {{_renewable_fact}}
SELECT CAST(d.year AS SMALLINT) AS year, d.month_name, t.type_name AS renewable_type, f.state,
       CAST(sum(f.installed_capacity_mw) AS DOUBLE) AS total_capacity_mw,
       CAST(sum(f.generation_mwh) AS DOUBLE) AS total_generation_mwh,
       CAST(sum(f.capacity_factor_pct) AS DOUBLE) / count(f.capacity_factor_pct) AS avg_capacity_factor_pct,
       CAST(sum(f.co2_avoided_tonnes) AS DOUBLE) AS total_co2_avoided,
       CAST(sum(f.project_count) AS BIGINT) AS total_projects,
       CAST(sum(f.investment_usd_millions) AS DOUBLE) AS total_investment_usd_m
FROM renewable_fact f JOIN date_dim d USING (date_key) JOIN type_dim t USING (type_key)
GROUP BY d.year, d.month_name, t.type_name, f.state
