SELECT return_id,
       round_even(energy_billed_mwh * 1000 * tariff_rate_ngn_kwh / 1000000 * 100, 0) / 100 AS revenue_calc
FROM (SELECT return_id,
             CASE WHEN isnan(energy_billed_mwh) THEN NULL ELSE energy_billed_mwh END AS energy_billed_mwh,
             CASE WHEN isnan(tariff_rate_ngn_kwh) THEN NULL ELSE tariff_rate_ngn_kwh END AS tariff_rate_ngn_kwh
      FROM energy_returns)
