WITH {{_energy_versions}},
lines AS (
  SELECT CASE WHEN disco IN ('Abuja DisCo', 'Benin DisCo', 'Eko DisCo', 'Enugu DisCo', 'Ibadan DisCo', 'Ikeja DisCo', 'Jos DisCo',
                             'Kaduna DisCo', 'Kano DisCo', 'Port Harcourt DisCo', 'Yola DisCo') THEN disco END AS disco,
         record_date, first_rn = 1 AS is_original, last_rn = 1 AS is_current,
         energy_injected_mwh, energy_billed_mwh, revenue_ngn_millions
  FROM versions WHERE record_date IS NOT NULL
),
totals AS (
  SELECT disco, record_date, count(*) FILTER (WHERE is_current AND NOT is_original) AS restated_lines,
         sum(energy_injected_mwh) FILTER (WHERE is_original) AS original_energy_injected_mwh,
         sum(energy_injected_mwh) FILTER (WHERE is_current) AS current_energy_injected_mwh,
         sum(energy_billed_mwh) FILTER (WHERE is_original) AS original_energy_billed_mwh,
         sum(energy_billed_mwh) FILTER (WHERE is_current) AS current_energy_billed_mwh,
         sum(revenue_ngn_millions) FILTER (WHERE is_original) AS original_revenue_ngn_millions,
         sum(revenue_ngn_millions) FILTER (WHERE is_current) AS current_revenue_ngn_millions
  FROM lines GROUP BY disco, record_date
)
SELECT disco, record_date, restated_lines,
       original_energy_injected_mwh, current_energy_injected_mwh,
       current_energy_injected_mwh - original_energy_injected_mwh AS change_energy_injected_mwh,
       original_energy_billed_mwh, current_energy_billed_mwh,
       current_energy_billed_mwh - original_energy_billed_mwh AS change_energy_billed_mwh,
       original_revenue_ngn_millions, current_revenue_ngn_millions,
       current_revenue_ngn_millions - original_revenue_ngn_millions AS change_revenue_ngn_millions
FROM totals
