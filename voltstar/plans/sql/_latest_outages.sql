-- Latest report per outage_id; ties on logged_at go to the greatest remaining columns in order.
latest_outages AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY outage_id ORDER BY
      logged_at DESC NULLS LAST, disco DESC NULLS LAST, affected_state DESC NULLS LAST,
      start_datetime DESC NULLS LAST, end_datetime DESC NULLS LAST, duration_hours DESC NULLS LAST,
      cause_category DESC NULLS LAST, severity DESC NULLS LAST, customers_affected DESC NULLS LAST,
      mwh_lost DESC NULLS LAST, response_time_hrs DESC NULLS LAST, fault_location DESC NULLS LAST,
      resolved DESC NULLS LAST) AS rn
    FROM outage_log) WHERE rn = 1
)
