WITH counts AS (
  SELECT count(*) FILTER (WHERE NOT isnan(energy_injected_mwh) AND (energy_injected_mwh < 0 OR energy_injected_mwh > 200000)) AS a,
         count(*) FILTER (WHERE NOT isnan(energy_billed_mwh) AND (energy_billed_mwh < 0 OR energy_billed_mwh > 150000)) AS b,
         count(*) FILTER (WHERE NOT isnan(loss_rate_pct) AND (loss_rate_pct < 0 OR loss_rate_pct > 80)) AS c,
         count(*) FILTER (WHERE NOT isnan(tariff_rate_ngn_kwh) AND (tariff_rate_ngn_kwh < 1 OR tariff_rate_ngn_kwh > 200)) AS d,
         count(*) FILTER (WHERE NOT isnan(hours_of_supply) AND (hours_of_supply < 0 OR hours_of_supply > 24)) AS e,
         count(*) FILTER (WHERE NOT isnan(collection_efficiency_pct) AND (collection_efficiency_pct < 0 OR collection_efficiency_pct > 100)) AS f
  FROM energy_returns
)
SELECT 'energy_injected_mwh' AS column_name, 0.0 AS lo, 200000.0 AS hi, a AS anomalies FROM counts
UNION ALL SELECT 'energy_billed_mwh', 0.0, 150000.0, b FROM counts
UNION ALL SELECT 'loss_rate_pct', 0.0, 80.0, c FROM counts
UNION ALL SELECT 'tariff_rate_ngn_kwh', 1.0, 200.0, d FROM counts
UNION ALL SELECT 'hours_of_supply', 0.0, 24.0, e FROM counts
UNION ALL SELECT 'collection_efficiency_pct', 0.0, 100.0, f FROM counts
UNION ALL SELECT 'total', NULL, NULL, a + b + c + d + e + f FROM counts
