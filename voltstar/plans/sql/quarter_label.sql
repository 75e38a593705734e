SELECT return_id,
       CAST(quarter(CAST(record_date AS DATE)) AS INTEGER) AS quarter,
       'Q' || CAST(quarter(CAST(record_date AS DATE)) AS VARCHAR) || ' ' || CAST(year AS VARCHAR) AS quarter_label
FROM energy_returns
