WITH $incident_views,
training_cells AS (SELECT primary_type, $feature_cells FROM usable),
$rank_views
SELECT
    primary_type,
    feature_index,
    label,
    n_rows,
    rank_sum,
    ln((n_rows + 1) / (SELECT sum(n_rows + 1) FROM labels)) AS log_prior,
    log_weight
FROM weights JOIN labels USING (primary_type)
