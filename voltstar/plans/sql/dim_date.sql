SELECT CAST(datediff('day', DATE '2019-01-01', d) + 1 AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
       CAST(year(d) AS SMALLINT) AS year, CAST(quarter(d) AS SMALLINT) AS quarter,
       'Q' || CAST(quarter(d) AS VARCHAR) || ' ' || CAST(year(d) AS VARCHAR) AS quarter_label,
       CAST(month(d) AS SMALLINT) AS month, monthname(d) AS month_name, CAST(day(d) AS SMALLINT) AS day_of_month,
       dayname(d) AS day_of_week, isodow(d) >= 6 AS is_weekend, CAST(year(d) AS SMALLINT) AS fiscal_year
FROM range(DATE '2019-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)
