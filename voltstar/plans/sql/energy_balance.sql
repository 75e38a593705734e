WITH v AS (
  SELECT return_id,
         CASE WHEN isnan(energy_injected_mwh) THEN NULL ELSE energy_injected_mwh END AS inj,
         CASE WHEN isnan(loss_rate_pct) THEN NULL ELSE loss_rate_pct END AS loss
  FROM energy_returns
)
SELECT return_id,
       round_even(inj * (1 - loss / 100) * 100, 0) / 100 AS energy_billed_calc,
       round_even((inj - inj * (1 - loss / 100)) * 100, 0) / 100 AS system_loss_calc
FROM v
