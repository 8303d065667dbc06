WITH $export_views
SELECT
    file_id,
    count(*) AS n_lines,
    count(timed_records.line_no) AS n_records,
    n_lines - 1 - n_records AS n_rejected,
    count(DISTINCT incident_id) AS n_ids,
    n_records - count(date_time) AS n_undated,
    min(date_time) AS first_time,
    max(date_time) AS last_time,
    (16 - len(list_intersect(coalesce(any_value(header_names), []), [
        'id', 'date', 'iucr', 'primary_type', 'location_description', 'arrest', 'domestic', 'beat', 'district',
        'ward', 'community_area', 'fbi_code', 'x_coordinate', 'y_coordinate', 'latitude', 'longitude'
    ])))::INT AS n_missing_columns
FROM export_lines JOIN headers USING (file_id) LEFT JOIN timed_records USING (file_id, line_no)
GROUP BY file_id
