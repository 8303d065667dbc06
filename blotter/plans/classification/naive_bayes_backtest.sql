WITH $incident_views,
cells AS (SELECT incident_id AS row_id, incident_year, primary_type, $feature_cells FROM usable),
training_cells AS (SELECT * FROM cells WHERE incident_year < 2016 AND feature <> 'date_number'),
test_cells AS (SELECT * FROM cells WHERE incident_year >= 2016),
$rank_views,
$naive_bayes_views
SELECT primary_type, predicted_type, count(*) AS n_incidents
FROM usable LEFT JOIN predictions ON row_id = incident_id
WHERE incident_year >= 2016
GROUP BY ALL
