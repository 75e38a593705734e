SELECT return_id, customer_class, voltage_level,
       CASE customer_class WHEN 'Residential_LV' THEN 'LV' WHEN 'Commercial_LV' THEN 'LV'
                           WHEN 'Industrial_HV' THEN 'HV' WHEN 'Special_Load_HV' THEN 'HV' END AS voltage_calc
FROM energy_returns
