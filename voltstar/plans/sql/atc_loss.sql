WITH v AS (SELECT return_id, CASE WHEN isnan(loss_rate_pct) THEN NULL ELSE loss_rate_pct END AS x FROM energy_returns)
SELECT return_id,
       CASE WHEN x < 0 THEN 0.0 WHEN x > 80 THEN 80.0 ELSE x END AS loss_rate_pct,
       CASE WHEN x < 0 THEN 0.0 WHEN x > 80 THEN 80.0 ELSE x END AS atc_c_loss_pct
FROM v
