WITH {{_disco_keys}},
c AS (SELECT CAST(record_date AS DATE) AS d, disco FROM energy_returns),
o AS (SELECT CAST(strptime(start_datetime, '%Y-%m-%d %H:%M:%S') AS DATE) AS d, disco FROM outage_log),
r AS (SELECT CAST(record_date AS DATE) AS d, renewable_type FROM renewable_output)
SELECT 'consumption' AS feed, 'read' AS stage, count(*) AS row_count FROM energy_returns
UNION ALL SELECT 'consumption', 'cleaned', count(*) FROM energy_returns
UNION ALL SELECT 'consumption', 'keyed', count(*) FROM c JOIN date_dim dd ON c.d = dd.full_date JOIN disco_dim dk ON c.disco = dk.disco_name
UNION ALL SELECT 'outages', 'read', count(*) FROM outage_log
UNION ALL SELECT 'outages', 'cleaned', count(*) FROM outage_log
UNION ALL SELECT 'outages', 'keyed', count(*) FROM o JOIN date_dim dd ON o.d = dd.full_date JOIN disco_dim dk ON o.disco = dk.disco_name
UNION ALL SELECT 'renewable', 'read', count(*) FROM renewable_output
UNION ALL SELECT 'renewable', 'cleaned', count(*) FROM renewable_output
UNION ALL SELECT 'renewable', 'keyed', count(*) FROM r JOIN date_dim dd ON r.d = dd.full_date JOIN type_dim tk ON r.renewable_type = tk.type_name
