-- The DisCo dimension's (key, name, region) rows.
disco_dim(disco_key, disco_name, region) AS (
  VALUES (1, 'Abuja DisCo', 'North Central'), (2, 'Benin DisCo', 'South South'), (3, 'Eko DisCo', 'South West'),
         (4, 'Enugu DisCo', 'South East'), (5, 'Ibadan DisCo', 'South West'), (6, 'Ikeja DisCo', 'South West'),
         (7, 'Jos DisCo', 'North Central'), (8, 'Kaduna DisCo', 'North West'), (9, 'Kano DisCo', 'North West'),
         (10, 'Port Harcourt DisCo', 'South South'), (11, 'Yola DisCo', 'North East')
),
class_dim(class_key, class_name) AS (
  VALUES (1, 'Residential_LV'), (2, 'Commercial_LV'), (3, 'Industrial_HV'), (4, 'Special_Load_HV')
),
band_dim(band_key, band_name, min_hours) AS (
  VALUES (1, 'Band A', 20.0), (2, 'Band B', 16.0), (3, 'Band C', 12.0), (4, 'Band D', 8.0), (5, 'Band E', 0.0)
),
type_dim(type_key, type_name) AS (
  VALUES (1, 'Solar_PV'), (2, 'Small_Hydro'), (3, 'Wind'), (4, 'Biomass')
),
date_dim AS (
  SELECT CAST(datediff('day', DATE '2019-01-01', d) + 1 AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
         year(d) AS year, monthname(d) AS month_name,
         'Q' || CAST(quarter(d) AS VARCHAR) || ' ' || CAST(year(d) AS VARCHAR) AS quarter_label
  FROM range(DATE '2019-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)
)
