SELECT return_id,
       round_even(CASE WHEN customer_count <> 0 THEN billed * 1000 / CAST(customer_count AS DOUBLE) END * 100, 0) / 100
         AS energy_per_customer_kwh
FROM (SELECT return_id, customer_count,
             CASE WHEN isnan(energy_billed_mwh) THEN NULL ELSE energy_billed_mwh END AS billed
      FROM energy_returns)
