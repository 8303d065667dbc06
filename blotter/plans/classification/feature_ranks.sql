WITH $incident_views,
training_cells AS (SELECT primary_type, $feature_cells FROM usable),
$rank_views
SELECT * FROM ranks
UNION ALL
SELECT 'primary_type', primary_type, n_rows, label FROM labels
