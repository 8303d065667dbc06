unnest([
    'location_description', 'arrest', 'domestic', 'beat', 'district', 'ward', 'community_area', 'fbi_code',
    'hour', 'week_day', 'month_of_year', 'month_day', 'date_number'
]) AS feature,
unnest(range(13))::INT AS feature_index,
unnest([
    location_description, arrest::VARCHAR, domestic::VARCHAR, beat::VARCHAR, district::VARCHAR, ward::VARCHAR,
    community_area::VARCHAR, fbi_code, "hour"::VARCHAR, week_day::VARCHAR, month_of_year::VARCHAR,
    month_day::VARCHAR, date_number::VARCHAR
]) AS category
