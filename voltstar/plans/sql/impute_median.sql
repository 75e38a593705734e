WITH src AS (
  SELECT * REPLACE (
    CASE WHEN isnan(energy_injected_mwh) THEN NULL ELSE energy_injected_mwh END AS energy_injected_mwh,
    CASE WHEN isnan(energy_billed_mwh) THEN NULL ELSE energy_billed_mwh END AS energy_billed_mwh,
    CASE WHEN isnan(system_loss_mwh) THEN NULL ELSE system_loss_mwh END AS system_loss_mwh,
    CASE WHEN isnan(loss_rate_pct) THEN NULL ELSE loss_rate_pct END AS loss_rate_pct,
    CASE WHEN isnan(tariff_rate_ngn_kwh) THEN NULL ELSE tariff_rate_ngn_kwh END AS tariff_rate_ngn_kwh,
    CASE WHEN isnan(revenue_ngn_millions) THEN NULL ELSE revenue_ngn_millions END AS revenue_ngn_millions,
    CASE WHEN isnan(collection_efficiency_pct) THEN NULL ELSE collection_efficiency_pct END AS collection_efficiency_pct,
    CASE WHEN isnan(hours_of_supply) THEN NULL ELSE hours_of_supply END AS hours_of_supply
  ) FROM energy_returns
),
m AS (
  SELECT median(CAST(year AS DOUBLE)) AS year, median(CAST(month AS DOUBLE)) AS month,
         median(energy_injected_mwh) AS inj, median(energy_billed_mwh) AS bil, median(system_loss_mwh) AS los,
         median(loss_rate_pct) AS lrp, median(tariff_rate_ngn_kwh) AS tar, median(revenue_ngn_millions) AS rev,
         median(CAST(customer_count AS DOUBLE)) AS cus, median(collection_efficiency_pct) AS col,
         median(hours_of_supply) AS hrs
  FROM src
)
SELECT s.return_id, s.record_date,
       coalesce(CAST(s.year AS DOUBLE), m.year) AS year, coalesce(CAST(s.month AS DOUBLE), m.month) AS month,
       s.month_name, s.disco, s.state, s.customer_class, s.voltage_level,
       coalesce(s.energy_injected_mwh, m.inj) AS energy_injected_mwh,
       coalesce(s.energy_billed_mwh, m.bil) AS energy_billed_mwh,
       coalesce(s.system_loss_mwh, m.los) AS system_loss_mwh,
       coalesce(s.loss_rate_pct, m.lrp) AS loss_rate_pct,
       coalesce(s.tariff_rate_ngn_kwh, m.tar) AS tariff_rate_ngn_kwh,
       coalesce(s.revenue_ngn_millions, m.rev) AS revenue_ngn_millions,
       coalesce(CAST(s.customer_count AS DOUBLE), m.cus) AS customer_count,
       coalesce(s.collection_efficiency_pct, m.col) AS collection_efficiency_pct,
       coalesce(s.hours_of_supply, m.hrs) AS hours_of_supply,
       s.reporting_unit, s.submitted_at
FROM src s CROSS JOIN m
