WITH v AS (
  SELECT entry_id,
         CASE WHEN isnan(installed_capacity_mw) THEN NULL ELSE installed_capacity_mw END AS cap,
         CASE WHEN isnan(capacity_factor_pct) THEN NULL ELSE capacity_factor_pct END / 100 AS f,
         1 + 0.08 * (CAST(year AS DOUBLE) - 2019) AS g
  FROM renewable_output
)
SELECT entry_id,
       round_even(cap * g * 100, 0) / 100 AS capacity_calc,
       round_even(cap * f * 730 * g * 100, 0) / 100 AS generation_calc
FROM v
