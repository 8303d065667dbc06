split_lines AS (
    SELECT
        *,
        regexp_full_match(line_text, ' *') AS is_blank,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') AS is_well_quoted,
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
        ) AS fields
    FROM export_lines
),
headers AS (
    SELECT
        file_id,
        line_no AS header_line_no,
        line_text AS header_text,
        CASE WHEN is_well_quoted AND NOT is_blank
             THEN list_transform(fields, lambda title: replace(lower(title), ' ', '_'))
        END AS header_names
    FROM split_lines
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_id)
),
body AS (
    SELECT
        *,
        CASE WHEN header_names IS NULL THEN 'bad_header'
             WHEN is_blank THEN 'blank'
             WHEN line_text = header_text THEN 'repeated_header'
             WHEN NOT is_well_quoted THEN 'bad_quotes'
             WHEN len(fields) <> len(header_names) THEN 'field_count'
        END AS reason
    FROM split_lines JOIN headers USING (file_id)
    WHERE line_no > header_line_no
),
cells AS (
    SELECT
        file_id,
        line_no,
        wanted,
        nullif(fields[list_position(header_names, wanted)], '') AS as_text,
        CASE lower(regexp_extract(as_text, '^ *([A-Za-z]+) *\z', 1))
             WHEN 'true' THEN true WHEN 'false' THEN false
        END AS as_flag,
        try_cast(regexp_extract(as_text, '^ *([+-]?\d+)(\.0+)? *\z', 1) AS BIGINT) AS as_integer,
        try_cast(regexp_extract(as_text, '^ *([+-]?\d+(\.\d+)?) *\z', 1) AS DOUBLE) AS as_double
    FROM body, unnest([
        'id', 'date', 'updated_on', 'iucr', 'primary_type', 'location_description', 'arrest', 'domestic', 'beat',
        'district', 'ward', 'community_area', 'fbi_code', 'x_coordinate', 'y_coordinate', 'latitude', 'longitude'
    ]) AS columns_read(wanted)
    WHERE reason IS NULL
),
records AS (
    SELECT
        file_id,
        line_no,
        max(as_integer) FILTER (wanted = 'id') AS incident_id,
        max(as_text) FILTER (wanted = 'date') AS date_text,
        max(as_text) FILTER (wanted = 'iucr') AS iucr,
        max(as_text) FILTER (wanted = 'primary_type') AS primary_type,
        max(as_text) FILTER (wanted = 'location_description') AS location_description,
        max(as_flag) FILTER (wanted = 'arrest') AS arrest,
        max(as_flag) FILTER (wanted = 'domestic') AS domestic,
        try_cast(max(as_integer) FILTER (wanted = 'beat') AS INT) AS beat,
        try_cast(max(as_integer) FILTER (wanted = 'district') AS INT) AS district,
        try_cast(max(as_integer) FILTER (wanted = 'ward') AS INT) AS ward,
        try_cast(max(as_integer) FILTER (wanted = 'community_area') AS INT) AS community_area,
        max(as_text) FILTER (wanted = 'fbi_code') AS fbi_code,
        max(as_double) FILTER (wanted = 'x_coordinate' AND isfinite(as_double)) AS x_coordinate,
        max(as_double) FILTER (wanted = 'y_coordinate' AND isfinite(as_double)) AS y_coordinate,
        max(as_double) FILTER (wanted = 'latitude' AND isfinite(as_double)) AS latitude,
        max(as_double) FILTER (wanted = 'longitude' AND isfinite(as_double)) AS longitude,
        max(as_text) FILTER (wanted = 'updated_on') AS updated_text
    FROM cells
    GROUP BY file_id, line_no
),
timed_records AS (
    SELECT *, ${time_of_date_text} AS date_time FROM records
),
record_calendar AS (
    SELECT *, ${calendar_columns}, ${validity_columns} FROM timed_records
)
