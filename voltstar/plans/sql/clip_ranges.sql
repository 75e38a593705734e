WITH v AS (
  SELECT return_id,
         CASE WHEN isnan(energy_injected_mwh) THEN NULL ELSE energy_injected_mwh END AS a,
         CASE WHEN isnan(energy_billed_mwh) THEN NULL ELSE energy_billed_mwh END AS b,
         CASE WHEN isnan(loss_rate_pct) THEN NULL ELSE loss_rate_pct END AS c,
         CASE WHEN isnan(tariff_rate_ngn_kwh) THEN NULL ELSE tariff_rate_ngn_kwh END AS d,
         CASE WHEN isnan(hours_of_supply) THEN NULL ELSE hours_of_supply END AS e,
         CASE WHEN isnan(collection_efficiency_pct) THEN NULL ELSE collection_efficiency_pct END AS f
  FROM energy_returns
)
SELECT return_id,
       CASE WHEN a < 0 THEN 0.0 WHEN a > 200000 THEN 200000.0 ELSE a END AS energy_injected_mwh,
       CASE WHEN b < 0 THEN 0.0 WHEN b > 150000 THEN 150000.0 ELSE b END AS energy_billed_mwh,
       CASE WHEN c < 0 THEN 0.0 WHEN c > 80 THEN 80.0 ELSE c END AS loss_rate_pct,
       CASE WHEN d < 1 THEN 1.0 WHEN d > 200 THEN 200.0 ELSE d END AS tariff_rate_ngn_kwh,
       CASE WHEN e < 0 THEN 0.0 WHEN e > 24 THEN 24.0 ELSE e END AS hours_of_supply,
       CASE WHEN f < 0 THEN 0.0 WHEN f > 100 THEN 100.0 ELSE f END AS collection_efficiency_pct
FROM v
