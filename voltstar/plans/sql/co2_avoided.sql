SELECT entry_id,
       round_even(CASE WHEN isnan(generation_mwh) THEN NULL ELSE generation_mwh END * 0.43 * 100, 0) / 100 AS co2_calc
FROM renewable_output
