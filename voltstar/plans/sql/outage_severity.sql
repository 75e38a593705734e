SELECT outage_id, duration_hours, severity,
       CASE WHEN duration_hours IS NULL THEN NULL WHEN duration_hours > 24 THEN 'Critical'
            WHEN duration_hours > 8 THEN 'High' ELSE 'Medium' END AS severity_calc
FROM outage_log
