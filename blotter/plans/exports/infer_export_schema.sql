WITH $export_views,
field_values AS (
    SELECT
        file_id,
        generate_subscripts(fields, 1) - 1 AS field_index,
        regexp_replace(unnest(fields), '^ +| +\z', '', 'g') AS field
    FROM body
    WHERE reason IS NULL
),
evidence AS (
    SELECT
        file_id,
        field_index,
        count(*) AS n_values,
        CASE WHEN bool_and(lower(field) IN ('true', 'false')) THEN 'boolean'
             WHEN bool_and(regexp_full_match(field, '[+-]?\d+')) THEN 'integer'
             WHEN bool_and(regexp_full_match(field, '[+-]?\d+(\.\d+)?')) THEN 'double'
        END AS narrow_type,
        bool_or(regexp_matches(field, '^0\d')) AS zero_padded
    FROM field_values
    WHERE field <> ''
    GROUP BY file_id, field_index
),
header_fields AS (
    SELECT file_id, generate_subscripts(header_names, 1) - 1 AS field_index, unnest(header_names) AS header_name
    FROM headers
)
SELECT
    file_id,
    field_index::INT AS field_index,
    coalesce(nullif(header_name, ''), '_c' || field_index) AS column_name,
    coalesce(narrow_type, 'string') AS inferred_type,
    coalesce(n_values, 0) AS n_values,
    coalesce(narrow_type IN ('integer', 'double') AND zero_padded, false) AS loses_zeros
FROM header_fields LEFT JOIN evidence USING (file_id, field_index)
