WITH {{_latest_outages}}, outage_source AS (SELECT * FROM latest_outages), {{_clean_outages}}, {{_disco_keys}},
{{_outage_fact}}
SELECT CAST(d.year AS SMALLINT) AS year, d.month_name, k.disco_name, k.region,
       count(*) AS total_outages,
       CAST(sum(f.saidi_minutes) AS DOUBLE) AS total_saidi_minutes,
       CAST(sum(f.saifi_events) AS BIGINT) AS total_saifi_events,
       CAST(sum(f.duration_hours) AS DOUBLE) / count(f.duration_hours) AS avg_duration_hours,
       CAST(sum(f.customers_affected) AS BIGINT) AS total_customers_affected,
       CAST(sum(f.mwh_lost) AS DOUBLE) AS total_mwh_lost,
       CAST(sum(f.response_time_hrs) AS DOUBLE) / count(f.response_time_hrs) AS avg_response_time_hrs
FROM outage_fact f JOIN date_dim d USING (date_key) JOIN disco_dim k USING (disco_key)
GROUP BY d.year, d.month_name, k.disco_name, k.region
