WITH {{_clean_consumption}}
SELECT return_id,
       CAST(CAST(energy_injected_mwh AS VARCHAR) AS DECIMAL(12,2)) AS energy_injected_mwh,
       CAST(CAST(energy_billed_mwh AS VARCHAR) AS DECIMAL(12,2)) AS energy_billed_mwh,
       CAST(CAST(system_loss_mwh AS VARCHAR) AS DECIMAL(12,2)) AS system_loss_mwh,
       CAST(CAST(loss_rate_pct AS VARCHAR) AS DECIMAL(6,2)) AS loss_rate_pct,
       CAST(CAST(atc_c_loss_pct AS VARCHAR) AS DECIMAL(6,2)) AS atc_c_loss_pct,
       CAST(CAST(hours_of_supply AS VARCHAR) AS DECIMAL(4,1)) AS hours_of_supply,
       CAST(CAST(collection_efficiency_pct AS VARCHAR) AS DECIMAL(6,2)) AS collection_efficiency_pct,
       CAST(CAST(tariff_rate_ngn_kwh AS VARCHAR) AS DECIMAL(8,2)) AS tariff_rate_ngn_kwh,
       CAST(CAST(revenue_ngn_millions AS VARCHAR) AS DECIMAL(12,2)) AS revenue_ngn_millions,
       CAST(CAST(revenue_collected_ngn_m AS VARCHAR) AS DECIMAL(12,2)) AS revenue_collected_ngn_m,
       CAST(CAST(CAST(customer_count AS VARCHAR) AS DECIMAL(38,0)) AS INTEGER) AS customer_count,
       CAST(CAST(energy_per_customer_kwh AS VARCHAR) AS DECIMAL(10,2)) AS energy_per_customer_kwh,
       state, region
FROM clean_consumption
