WITH {{_clean_consumption}}, {{_disco_keys}}
SELECT return_id, 'record_date' AS column_name, CAST(record_date AS VARCHAR) AS value FROM clean_consumption
WHERE record_date IS NOT NULL AND record_date NOT IN (SELECT full_date FROM date_dim)
UNION ALL
SELECT return_id, 'disco', disco FROM clean_consumption
WHERE disco IS NOT NULL AND disco NOT IN (SELECT disco_name FROM disco_dim)
UNION ALL
SELECT return_id, 'customer_class', customer_class FROM clean_consumption
WHERE customer_class IS NOT NULL AND customer_class NOT IN (SELECT class_name FROM class_dim)
UNION ALL
SELECT return_id, 'tariff_band', tariff_band FROM clean_consumption
WHERE tariff_band IS NOT NULL AND tariff_band NOT IN (SELECT band_name FROM band_dim)
