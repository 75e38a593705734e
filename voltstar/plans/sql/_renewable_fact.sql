renewable_fact AS (
  SELECT dd.date_key, tk.type_key, r.state,
         CAST(CAST(r.installed_capacity_mw AS VARCHAR) AS DECIMAL(10,2)) AS installed_capacity_mw,
         CAST(CAST(r.generation_mwh AS VARCHAR) AS DECIMAL(12,2)) AS generation_mwh,
         CAST(CAST(r.capacity_factor_pct AS VARCHAR) AS DECIMAL(6,2)) AS capacity_factor_pct,
         CAST(CAST(r.grid_share_pct AS VARCHAR) AS DECIMAL(8,4)) AS grid_share_pct,
         CAST(CAST(r.co2_avoided_tonnes AS VARCHAR) AS DECIMAL(12,2)) AS co2_avoided_tonnes,
         CAST(r.project_count AS INTEGER) AS project_count,
         CAST(CAST(r.investment_usd_millions AS VARCHAR) AS DECIMAL(12,2)) AS investment_usd_millions,
         CAST(CAST(r.lcoe_estimate_usd_mwh AS VARCHAR) AS DECIMAL(8,2)) AS lcoe_estimate_usd_mwh
  FROM clean_renewable r
  JOIN date_dim dd ON r.record_date = dd.full_date
  JOIN type_dim tk ON r.renewable_type = tk.type_name
)
