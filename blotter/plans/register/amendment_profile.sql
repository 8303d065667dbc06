WITH $version_views,
amended AS (
    SELECT * EXCLUDE (delivery_id, published_at, date_time)
    FROM winners SEMI JOIN incidents USING (incident_id)
    WHERE delivery_id IS NOT NULL
),
new_cells AS (
    FROM (SELECT incident_id, COLUMNS(* EXCLUDE (incident_id))::VARCHAR FROM amended)
    UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (incident_id))))
),
old_cells AS (
    FROM (SELECT incident_id, COLUMNS(* EXCLUDE (incident_id))::VARCHAR FROM incidents)
    UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (COLUMNS(* EXCLUDE (incident_id))))
)
SELECT
    column_name,
    count(incident_id) AS n_amended,
    count(*) FILTER (old_value IS NULL AND new_value IS NOT NULL) AS n_filled,
    count(*) FILTER (old_value IS NOT NULL AND new_value IS NULL) AS n_cleared,
    count(*) FILTER (old_value <> new_value) AS n_changed
FROM (DESCRIBE SELECT * EXCLUDE (incident_id, updated_on) FROM incidents)
LEFT JOIN (new_cells JOIN old_cells USING (incident_id, column_name)) USING (column_name)
GROUP BY column_name
