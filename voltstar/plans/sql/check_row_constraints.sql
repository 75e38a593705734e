WITH outage_source AS (SELECT * FROM outage_log), {{_clean_outages}},
rules(rule, lim) AS (VALUES ('outage_id', 20), ('cause_category', 50), ('cause_grouped', 30), ('severity', 10),
                            ('affected_state', 40), ('fault_location', 120)),
lengths AS (
  SELECT outage_id, 'outage_id' AS rule, length(outage_id) AS n FROM clean_outages
  UNION ALL SELECT outage_id, 'cause_category', length(cause_category) FROM clean_outages
  UNION ALL SELECT outage_id, 'cause_grouped', length(cause_grouped) FROM clean_outages
  UNION ALL SELECT outage_id, 'severity', length(severity) FROM clean_outages
  UNION ALL SELECT outage_id, 'affected_state', length(affected_state) FROM clean_outages
  UNION ALL SELECT outage_id, 'fault_location', length(fault_location) FROM clean_outages
)
SELECT outage_id, 'outage_id' AS rule, CAST(NULL AS INTEGER) AS actual_length FROM clean_outages WHERE outage_id IS NULL
UNION ALL
SELECT outage_id, 'start_datetime', CAST(NULL AS INTEGER) FROM clean_outages WHERE start_datetime IS NULL
UNION ALL
SELECT l.outage_id, l.rule, CAST(l.n AS INTEGER) FROM lengths l JOIN rules r USING (rule) WHERE l.n > r.lim
