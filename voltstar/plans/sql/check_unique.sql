SELECT outage_id, count(*) AS occurrences FROM outage_log GROUP BY outage_id HAVING count(*) > 1
