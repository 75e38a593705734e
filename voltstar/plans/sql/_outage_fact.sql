-- Typed outage fact rows of the latest reports, with length-limit breakers quarantined.
outage_fact AS (
  SELECT o.outage_id, dd.date_key, dk.disco_key, o.start_datetime, o.end_datetime,
         CAST(CAST(o.duration_hours AS VARCHAR) AS DECIMAL(8,2)) AS duration_hours,
         CAST(CAST(o.response_time_hrs AS VARCHAR) AS DECIMAL(6,2)) AS response_time_hrs,
         CAST(o.customers_affected AS INTEGER) AS customers_affected,
         CAST(CAST(o.mwh_lost AS VARCHAR) AS DECIMAL(10,2)) AS mwh_lost,
         CAST(CAST(o.saidi_minutes AS VARCHAR) AS DECIMAL(12,0)) AS saidi_minutes,
         o.saifi_events, o.cause_category, o.cause_grouped, o.severity, o.affected_state, o.fault_location, o.resolved
  FROM clean_outages o
  JOIN date_dim dd ON CAST(o.start_datetime AS DATE) = dd.full_date
  JOIN disco_dim dk ON o.disco = dk.disco_name
  WHERE coalesce(length(o.outage_id) <= 20, TRUE) AND coalesce(length(o.fault_location) <= 120, TRUE)
    AND coalesce(length(o.cause_category) <= 50, TRUE) AND coalesce(length(o.severity) <= 10, TRUE)
    AND coalesce(length(o.affected_state) <= 40, TRUE) AND coalesce(length(o.cause_grouped) <= 30, TRUE)
)
