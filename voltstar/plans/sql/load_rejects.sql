WITH {{_clean_consumption}}, outage_source AS (SELECT * FROM outage_log), {{_clean_outages}}, {{_clean_renewable}},
{{_disco_keys}}
SELECT 'consumption' AS feed, CAST(c.return_id AS VARCHAR) AS row_ref,
       dd.date_key IS NULL AS no_date_key, dk.disco_key IS NULL AS no_entity_key
FROM clean_consumption c
LEFT JOIN date_dim dd ON c.record_date = dd.full_date LEFT JOIN disco_dim dk ON c.disco = dk.disco_name
WHERE dd.date_key IS NULL OR dk.disco_key IS NULL
UNION ALL
SELECT 'outages', o.outage_id, dd.date_key IS NULL, dk.disco_key IS NULL
FROM clean_outages o
LEFT JOIN date_dim dd ON CAST(o.start_datetime AS DATE) = dd.full_date LEFT JOIN disco_dim dk ON o.disco = dk.disco_name
WHERE dd.date_key IS NULL OR dk.disco_key IS NULL
UNION ALL
SELECT 'renewable', CAST(r.entry_id AS VARCHAR), dd.date_key IS NULL, tk.type_key IS NULL
FROM clean_renewable r
LEFT JOIN date_dim dd ON r.record_date = dd.full_date LEFT JOIN type_dim tk ON r.renewable_type = tk.type_name
WHERE dd.date_key IS NULL OR tk.type_key IS NULL
