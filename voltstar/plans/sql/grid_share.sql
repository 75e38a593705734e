SELECT entry_id,
       round_even(CASE WHEN isnan(generation_mwh) THEN NULL ELSE generation_mwh END / 3200000 * 100 * 10000, 0) / 10000
         AS grid_share_pct
FROM renewable_output
