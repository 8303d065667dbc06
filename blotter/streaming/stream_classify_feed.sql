WITH $incident_views, $feed_views,
training_cells AS (
    SELECT * FROM (SELECT primary_type, $feature_cells FROM usable) WHERE feature <> 'date_number'
),
test_cells AS (SELECT delivery_id AS row_id, $feature_cells FROM messages WHERE has_features),
$rank_views,
$naive_bayes_views
SELECT delivery_id, incident_id, primary_type, predicted_type
FROM messages LEFT JOIN predictions ON row_id = delivery_id
