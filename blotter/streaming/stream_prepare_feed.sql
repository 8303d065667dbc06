WITH $feed_views
SELECT
    delivery_id,
    incident_id,
    CASE WHEN NOT is_placed THEN 'no_point' WHEN NOT is_reportable THEN 'no_location' ELSE 'ok' END AS status,
    primary_type, date_time, "hour", week_day, month_of_year, month_day, date_number
FROM messages
