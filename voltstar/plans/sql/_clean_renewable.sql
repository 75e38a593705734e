clean_renewable AS (
  SELECT * REPLACE (
           CAST(record_date AS DATE) AS record_date,
           CASE WHEN isnan(installed_capacity_mw) THEN NULL ELSE installed_capacity_mw END AS installed_capacity_mw,
           CASE WHEN isnan(generation_mwh) THEN NULL ELSE generation_mwh END AS generation_mwh,
           CASE WHEN isnan(capacity_factor_pct) THEN NULL ELSE capacity_factor_pct END AS capacity_factor_pct,
           CASE WHEN isnan(co2_avoided_tonnes) THEN NULL ELSE co2_avoided_tonnes END AS co2_avoided_tonnes,
           CASE WHEN isnan(investment_usd_millions) THEN NULL ELSE investment_usd_millions END AS investment_usd_millions),
         CAST(quarter(CAST(record_date AS DATE)) AS INTEGER) AS quarter,
         round_even(CASE WHEN isnan(generation_mwh) THEN NULL ELSE generation_mwh END / 3200000 * 100 * 10000, 0) / 10000
           AS grid_share_pct,
         CASE renewable_type WHEN 'Solar_PV' THEN 45.0 WHEN 'Small_Hydro' THEN 55.0
                             WHEN 'Wind' THEN 65.0 WHEN 'Biomass' THEN 80.0 END AS lcoe_estimate_usd_mwh
  FROM renewable_output
)
