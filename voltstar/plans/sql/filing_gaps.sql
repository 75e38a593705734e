-- Every month between a unit's first and last one that it didn't file, numbered so that runs share a number.
WITH filed AS (
  SELECT DISTINCT reporting_unit, customer_class, CAST(record_date AS DATE) AS month FROM energy_returns
  WHERE reporting_unit IS NOT NULL AND record_date IS NOT NULL
    AND customer_class IN ('Residential_LV', 'Commercial_LV', 'Industrial_HV', 'Special_Load_HV')
),
expected AS (
  SELECT reporting_unit, customer_class, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM filed GROUP BY reporting_unit, customer_class
),
missing AS (
  SELECT *, datediff('month', DATE '2000-01-01', month) - row_number() OVER (PARTITION BY reporting_unit, customer_class ORDER BY month) AS run
  FROM expected ANTI JOIN filed USING (reporting_unit, customer_class, month)
)
SELECT reporting_unit, customer_class, min(month) AS gap_start, max(month) AS gap_end, CAST(count(*) AS INTEGER) AS months_missing
FROM missing GROUP BY reporting_unit, customer_class, run
