-- Enriched outage reports of a log relation named in the including query.
clean_outages AS (
  WITH t AS (
    SELECT * REPLACE (
      CAST(strptime(start_datetime, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS start_datetime,
      CAST(strptime(end_datetime, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS end_datetime)
    FROM outage_source
  )
  SELECT *,
         CAST(year(start_datetime) AS INTEGER) AS year, CAST(month(start_datetime) AS INTEGER) AS month,
         CAST(hour(start_datetime) AS INTEGER) AS hour_of_day, dayname(start_datetime) AS day_of_week,
         round_even(CAST(epoch_us(end_datetime) - epoch_us(start_datetime) AS DOUBLE) / 3600000000 * 100, 0) / 100
           AS duration_hours_calc,
         round_even(duration_hours * 60 * CAST(customers_affected AS DOUBLE), 0) AS saidi_minutes,
         1 AS saifi_events,
         coalesce(CASE cause_category
           WHEN 'Conductor Failure' THEN 'Technical' WHEN 'Transformer Fault' THEN 'Technical'
           WHEN 'Cable Fault' THEN 'Technical' WHEN 'Equipment Overload' THEN 'Technical'
           WHEN 'Substation Tripping' THEN 'Technical' WHEN 'Metering Fault' THEN 'Technical'
           WHEN 'Tree Contact' THEN 'Environmental' WHEN 'Storm Damage' THEN 'Environmental'
           WHEN 'Vandalism' THEN 'Non-Technical' WHEN 'Billing Disconnect' THEN 'Non-Technical'
           WHEN 'Load Shedding (GENCO)' THEN 'System' END, 'Other') AS cause_grouped
  FROM t
)
