WITH {{_clean_consumption}}, {{_disco_keys}}, {{_consumption_fact}},
agg AS (
  SELECT k.region, CAST(d.year AS SMALLINT) AS year,
         CAST(sum(f.atc_c_loss_pct) AS DOUBLE) / count(f.atc_c_loss_pct) AS avg_atc_c_loss_pct,
         100 * (1 - (CAST(sum(f.energy_billed_mwh) AS DOUBLE) / nullif(CAST(sum(f.energy_injected_mwh) AS DOUBLE), 0))
                  * (CAST(sum(f.revenue_collected_ngn_m) AS DOUBLE) / nullif(CAST(sum(f.revenue_ngn_millions) AS DOUBLE), 0)))
           AS true_atc_c_loss_pct
  FROM consumption_fact f JOIN date_dim d USING (date_key) JOIN disco_dim k USING (disco_key)
  GROUP BY k.region, d.year
)
SELECT a.region, a.year, a.avg_atc_c_loss_pct, a.true_atc_c_loss_pct,
       a.true_atc_c_loss_pct - p.true_atc_c_loss_pct AS change_pct_points
FROM agg a LEFT JOIN agg p ON p.region = a.region AND p.year = a.year - 1
