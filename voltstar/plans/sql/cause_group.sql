SELECT outage_id, cause_category,
       coalesce(CASE cause_category
         WHEN 'Conductor Failure' THEN 'Technical' WHEN 'Transformer Fault' THEN 'Technical'
         WHEN 'Cable Fault' THEN 'Technical' WHEN 'Equipment Overload' THEN 'Technical'
         WHEN 'Substation Tripping' THEN 'Technical' WHEN 'Metering Fault' THEN 'Technical'
         WHEN 'Tree Contact' THEN 'Environmental' WHEN 'Storm Damage' THEN 'Environmental'
         WHEN 'Vandalism' THEN 'Non-Technical' WHEN 'Billing Disconnect' THEN 'Non-Technical'
         WHEN 'Load Shedding (GENCO)' THEN 'System' END, 'Other') AS cause_grouped
FROM outage_log
