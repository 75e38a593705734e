SELECT entry_id, renewable_type,
       CASE renewable_type WHEN 'Solar_PV' THEN 45.0 WHEN 'Small_Hydro' THEN 55.0
                           WHEN 'Wind' THEN 65.0 WHEN 'Biomass' THEN 80.0 END AS lcoe_estimate_usd_mwh
FROM renewable_output
