WITH $export_views,
-- Outside quotes, drop the spaces after the start of the line or a comma; then read the same records again.
stripped_lines AS (
    SELECT
        file_id,
        line_no,
        array_to_string(list_transform(
            string_split(line_text, '"'),
            lambda part, i: CASE WHEN i % 2 = 1 THEN regexp_replace(part, '(^|,) +', '\1', 'g') ELSE part END
        ), '"') || CASE WHEN line_no = header_line_no THEN ',header' ELSE ',record' END AS line_text
    FROM export_lines JOIN headers USING (file_id)
    ANTI JOIN (SELECT * FROM body WHERE reason IS NOT NULL) USING (file_id, line_no)
),
stripped_records AS (
    WITH export_lines AS (SELECT * FROM stripped_lines), $export_views
    SELECT * FROM timed_records
)
SELECT
    row_number() OVER (ORDER BY file_id, line_no) - 1 AS row_index,
    epoch(date_time) AS epoch_seconds,
    coalesce(iucr, '0') AS iucr,
    (dense_rank() OVER (ORDER BY coalesce(primary_type, '0')) - 1)::INT AS type_code,
    (dense_rank() OVER (ORDER BY coalesce(location_description, '0')) - 1)::INT AS location_code,
    coalesce(arrest, false)::DOUBLE AS arrest,
    coalesce(domestic, false)::DOUBLE AS domestic,
    coalesce(beat, 0) AS beat,
    coalesce(district, 0) AS district,
    coalesce(ward, 0) AS ward,
    coalesce(x_coordinate, 0) AS x_coordinate,
    coalesce(y_coordinate, 0) AS y_coordinate,
    coalesce(latitude, 0) AS latitude,
    coalesce(longitude, 0) AS longitude
FROM stripped_records
