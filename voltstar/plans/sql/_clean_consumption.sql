-- Cleaned energy returns: parsed date, quarter and label, exact medians, clamps, derived measures.
clean_consumption AS (
  WITH src AS (
    SELECT return_id,
           CAST(record_date AS DATE) AS record_date,
           year, month, month_name, disco, state, customer_class, voltage_level,
           CASE WHEN isnan(energy_injected_mwh) THEN NULL ELSE energy_injected_mwh END AS energy_injected_mwh,
           CASE WHEN isnan(energy_billed_mwh) THEN NULL ELSE energy_billed_mwh END AS energy_billed_mwh,
           CASE WHEN isnan(system_loss_mwh) THEN NULL ELSE system_loss_mwh END AS system_loss_mwh,
           CASE WHEN isnan(loss_rate_pct) THEN NULL ELSE loss_rate_pct END AS loss_rate_pct,
           CASE WHEN isnan(tariff_rate_ngn_kwh) THEN NULL ELSE tariff_rate_ngn_kwh END AS tariff_rate_ngn_kwh,
           CASE WHEN isnan(revenue_ngn_millions) THEN NULL ELSE revenue_ngn_millions END AS revenue_ngn_millions,
           customer_count,
           CASE WHEN isnan(collection_efficiency_pct) THEN NULL ELSE collection_efficiency_pct END AS collection_efficiency_pct,
           CASE WHEN isnan(hours_of_supply) THEN NULL ELSE hours_of_supply END AS hours_of_supply,
           reporting_unit, submitted_at,
           quarter(CAST(record_date AS DATE)) AS quarter,
           'Q' || CAST(quarter(CAST(record_date AS DATE)) AS VARCHAR) || ' ' || CAST(year AS VARCHAR) AS quarter_label
    FROM energy_returns
  ),
  med AS (
    SELECT median(CAST(year AS DOUBLE)) AS year, median(CAST(month AS DOUBLE)) AS month,
           median(energy_injected_mwh) AS energy_injected_mwh, median(energy_billed_mwh) AS energy_billed_mwh,
           median(system_loss_mwh) AS system_loss_mwh, median(loss_rate_pct) AS loss_rate_pct,
           median(tariff_rate_ngn_kwh) AS tariff_rate_ngn_kwh, median(revenue_ngn_millions) AS revenue_ngn_millions,
           median(CAST(customer_count AS DOUBLE)) AS customer_count,
           median(collection_efficiency_pct) AS collection_efficiency_pct,
           median(hours_of_supply) AS hours_of_supply, median(CAST(quarter AS DOUBLE)) AS quarter
    FROM src
  ),
  filled AS (
    SELECT s.return_id, s.record_date,
           coalesce(CAST(s.year AS DOUBLE), m.year) AS year,
           coalesce(CAST(s.month AS DOUBLE), m.month) AS month,
           s.month_name, s.disco, s.state, s.customer_class, s.voltage_level,
           coalesce(s.energy_injected_mwh, m.energy_injected_mwh) AS energy_injected_mwh,
           coalesce(s.energy_billed_mwh, m.energy_billed_mwh) AS energy_billed_mwh,
           coalesce(s.system_loss_mwh, m.system_loss_mwh) AS system_loss_mwh,
           coalesce(s.loss_rate_pct, m.loss_rate_pct) AS loss_rate_pct,
           coalesce(s.tariff_rate_ngn_kwh, m.tariff_rate_ngn_kwh) AS tariff_rate_ngn_kwh,
           coalesce(s.revenue_ngn_millions, m.revenue_ngn_millions) AS revenue_ngn_millions,
           coalesce(CAST(s.customer_count AS DOUBLE), m.customer_count) AS customer_count,
           coalesce(s.collection_efficiency_pct, m.collection_efficiency_pct) AS collection_efficiency_pct,
           coalesce(s.hours_of_supply, m.hours_of_supply) AS hours_of_supply,
           s.reporting_unit, s.submitted_at,
           coalesce(CAST(s.quarter AS DOUBLE), m.quarter) AS quarter,
           s.quarter_label
    FROM src s CROSS JOIN med m
  ),
  clipped AS (
    SELECT * REPLACE (
      CASE WHEN energy_injected_mwh < 0 THEN 0.0 WHEN energy_injected_mwh > 200000 THEN 200000.0 ELSE energy_injected_mwh END AS energy_injected_mwh,
      CASE WHEN energy_billed_mwh < 0 THEN 0.0 WHEN energy_billed_mwh > 150000 THEN 150000.0 ELSE energy_billed_mwh END AS energy_billed_mwh,
      CASE WHEN loss_rate_pct < 0 THEN 0.0 WHEN loss_rate_pct > 80 THEN 80.0 ELSE loss_rate_pct END AS loss_rate_pct,
      CASE WHEN tariff_rate_ngn_kwh < 1 THEN 1.0 WHEN tariff_rate_ngn_kwh > 200 THEN 200.0 ELSE tariff_rate_ngn_kwh END AS tariff_rate_ngn_kwh,
      CASE WHEN hours_of_supply < 0 THEN 0.0 WHEN hours_of_supply > 24 THEN 24.0 ELSE hours_of_supply END AS hours_of_supply,
      CASE WHEN collection_efficiency_pct < 0 THEN 0.0 WHEN collection_efficiency_pct > 100 THEN 100.0 ELSE collection_efficiency_pct END AS collection_efficiency_pct
    )
    FROM filled
  )
  SELECT *,
         loss_rate_pct AS atc_c_loss_pct,
         round_even(revenue_ngn_millions * collection_efficiency_pct / 100 * 100, 0) / 100 AS revenue_collected_ngn_m,
         round_even(CASE WHEN customer_count <> 0 THEN energy_billed_mwh * 1000 / customer_count END * 100, 0) / 100
           AS energy_per_customer_kwh,
         CASE WHEN hours_of_supply > 0 AND hours_of_supply <= 4 THEN 'Band E'
              WHEN hours_of_supply > 4 AND hours_of_supply <= 8 THEN 'Band D'
              WHEN hours_of_supply > 8 AND hours_of_supply <= 12 THEN 'Band C'
              WHEN hours_of_supply > 12 AND hours_of_supply <= 16 THEN 'Band B'
              WHEN hours_of_supply > 16 AND hours_of_supply <= 24 THEN 'Band A' END AS tariff_band,
         {{_region_case}} AS region
  FROM clipped
)
