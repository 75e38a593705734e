WITH {{_latest_outages}}, outage_source AS (SELECT * FROM latest_outages), {{_clean_outages}}, {{_disco_keys}},
flagged AS (
  SELECT o.outage_id,
         CASE WHEN length(o.outage_id) > 20 THEN 'outage_id'
              WHEN length(o.cause_category) > 50 THEN 'cause_category'
              WHEN length(o.cause_grouped) > 30 THEN 'cause_grouped'
              WHEN length(o.severity) > 10 THEN 'severity'
              WHEN length(o.affected_state) > 40 THEN 'affected_state'
              WHEN length(o.fault_location) > 120 THEN 'fault_location' END AS broken_rule,
         CAST(length(o.outage_id) AS INTEGER) AS outage_id_length,
         CAST(length(o.fault_location) AS INTEGER) AS fault_location_length,
         dd.date_key, dk.disco_key
  FROM clean_outages o
  JOIN date_dim dd ON CAST(o.start_datetime AS DATE) = dd.full_date
  JOIN disco_dim dk ON o.disco = dk.disco_name
)
SELECT * FROM flagged WHERE broken_rule IS NOT NULL
