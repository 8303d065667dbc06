WITH $incident_views
SELECT
    incident_id, primary_type, location_description, arrest, domestic, date_time, year_start, year_label,
    "hour", week_day, month_of_year, month_day, date_number
FROM prepared
