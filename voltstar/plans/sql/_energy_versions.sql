copies AS (
  SELECT * EXCLUDE (rn) REPLACE (
           CASE WHEN NOT isnan(energy_injected_mwh) THEN energy_injected_mwh END AS energy_injected_mwh,
           CASE WHEN NOT isnan(energy_billed_mwh) THEN energy_billed_mwh END AS energy_billed_mwh,
           CASE WHEN NOT isnan(revenue_ngn_millions) THEN revenue_ngn_millions END AS revenue_ngn_millions)
  FROM (SELECT *, row_number() OVER (PARTITION BY return_id ORDER BY submitted_at DESC) AS rn FROM energy_returns)
  WHERE rn = 1
),
versions AS (
  SELECT *, row_number() OVER (line ORDER BY submitted_at, return_id) AS first_rn,
         row_number() OVER (line ORDER BY submitted_at DESC, return_id DESC) AS last_rn
  FROM copies
  WINDOW line AS (PARTITION BY record_date, year, month, month_name, disco, state, customer_class, voltage_level, system_loss_mwh,
                  loss_rate_pct, tariff_rate_ngn_kwh, customer_count, collection_efficiency_pct, hours_of_supply, reporting_unit)
)
