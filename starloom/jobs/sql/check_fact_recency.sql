SELECT newest_activity_date, DATE '2024-07-13' AS threshold_date
FROM (SELECT max(activity_date) AS newest_activity_date FROM @full_refresh_fact)
WHERE newest_activity_date IS NULL OR newest_activity_date < DATE '2024-07-13'
