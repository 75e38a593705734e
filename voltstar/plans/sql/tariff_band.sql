SELECT return_id, hours_of_supply,
       CASE WHEN isnan(hours_of_supply) THEN NULL
            WHEN hours_of_supply > 0 AND hours_of_supply <= 4 THEN 'Band E'
            WHEN hours_of_supply > 4 AND hours_of_supply <= 8 THEN 'Band D'
            WHEN hours_of_supply > 8 AND hours_of_supply <= 12 THEN 'Band C'
            WHEN hours_of_supply > 12 AND hours_of_supply <= 16 THEN 'Band B'
            WHEN hours_of_supply > 16 AND hours_of_supply <= 24 THEN 'Band A' END AS tariff_band
FROM energy_returns
