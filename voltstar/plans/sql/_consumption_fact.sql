-- Typed consumption fact rows (decimals cast through text, as a database rounds on insert).
consumption_fact AS (
  SELECT dd.date_key, dk.disco_key, ck.class_key, bk.band_key,
         CAST(CAST(c.energy_injected_mwh AS VARCHAR) AS DECIMAL(12,2)) AS energy_injected_mwh,
         CAST(CAST(c.energy_billed_mwh AS VARCHAR) AS DECIMAL(12,2)) AS energy_billed_mwh,
         CAST(CAST(c.system_loss_mwh AS VARCHAR) AS DECIMAL(12,2)) AS system_loss_mwh,
         CAST(CAST(c.loss_rate_pct AS VARCHAR) AS DECIMAL(6,2)) AS loss_rate_pct,
         CAST(CAST(c.atc_c_loss_pct AS VARCHAR) AS DECIMAL(6,2)) AS atc_c_loss_pct,
         CAST(CAST(c.hours_of_supply AS VARCHAR) AS DECIMAL(4,1)) AS hours_of_supply,
         CAST(CAST(c.collection_efficiency_pct AS VARCHAR) AS DECIMAL(6,2)) AS collection_efficiency_pct,
         CAST(CAST(c.tariff_rate_ngn_kwh AS VARCHAR) AS DECIMAL(8,2)) AS tariff_rate_ngn_kwh,
         CAST(CAST(c.revenue_ngn_millions AS VARCHAR) AS DECIMAL(12,2)) AS revenue_ngn_millions,
         CAST(CAST(c.revenue_collected_ngn_m AS VARCHAR) AS DECIMAL(12,2)) AS revenue_collected_ngn_m,
         CAST(CAST(CAST(c.customer_count AS VARCHAR) AS DECIMAL(38,0)) AS INTEGER) AS customer_count,
         CAST(CAST(c.energy_per_customer_kwh AS VARCHAR) AS DECIMAL(10,2)) AS energy_per_customer_kwh,
         c.state, c.region
  FROM clean_consumption c
  JOIN date_dim dd ON c.record_date = dd.full_date
  JOIN disco_dim dk ON c.disco = dk.disco_name
  LEFT JOIN class_dim ck ON c.customer_class = ck.class_name
  LEFT JOIN band_dim bk ON c.tariff_band = bk.band_name
)
