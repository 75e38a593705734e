WITH outage_source AS (SELECT * FROM outage_log), {{_clean_outages}}
SELECT * FROM clean_outages
