SELECT return_id,
       round_even(revenue_ngn_millions * collection_efficiency_pct / 100 * 100, 0) / 100 AS revenue_collected_ngn_m
FROM (SELECT return_id,
             CASE WHEN isnan(revenue_ngn_millions) THEN NULL ELSE revenue_ngn_millions END AS revenue_ngn_millions,
             CASE WHEN isnan(collection_efficiency_pct) THEN NULL ELSE collection_efficiency_pct END AS collection_efficiency_pct
      FROM energy_returns)
