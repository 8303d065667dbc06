WITH profiled(column_name, zero) AS (
    VALUES ('date_text', '0'), ('iucr', '0'), ('primary_type', '0'), ('location_description', '0'),
        ('arrest', 'false'), ('domestic', 'false'), ('beat', '0'), ('district', '0'), ('ward', '0'),
        ('community_area', '0'), ('fbi_code', '0'), ('x_coordinate', '0.0'), ('y_coordinate', '0.0'),
        ('latitude', '0.0'), ('longitude', '0.0')
),
as_text AS (
    SELECT
        COLUMNS(* EXCLUDE (x_coordinate, y_coordinate, latitude, longitude))::VARCHAR,
        nullif(regexp_replace(COLUMNS('_coordinate|itude')::VARCHAR, '^-(0\.0|nan)\z', '\1'), 'nan')
    FROM incidents
),
cells AS (UNPIVOT as_text ON COLUMNS(*) INTO NAME column_name VALUE category)
SELECT
    column_name,
    (SELECT count(*) FROM incidents) AS n_rows,
    (SELECT count(*) FROM incidents) - count(category) AS n_missing,
    count(*) FILTER (regexp_full_match(category, ' *')) AS n_blank,
    count(*) FILTER (category = zero) AS n_zero,
    count(DISTINCT category) AS n_distinct
FROM profiled LEFT JOIN cells USING (column_name)
GROUP BY column_name
