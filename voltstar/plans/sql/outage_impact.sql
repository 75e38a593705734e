SELECT outage_id,
       round_even(duration_hours * 60 * CAST(customers_affected AS DOUBLE), 0) AS saidi_minutes,
       1 AS saifi_events
FROM outage_log
