unnest(['type', 'arrest_year', 'hour', 'location', 'location_hour', 'week_day', 'month', 'month_day']) AS report,
unnest([NULL, arrest::VARCHAR, NULL, NULL, location_description, NULL, NULL, NULL]) AS series,
unnest([
    primary_type, incident_year::VARCHAR, "hour"::VARCHAR, location_description, "hour"::VARCHAR,
    week_day::VARCHAR, month_of_year::VARCHAR, month_day::VARCHAR
]) AS bucket
