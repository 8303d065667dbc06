WITH $incident_views,
training_cells AS (SELECT incident_id, incident_year % 5 AS fold, primary_type, $feature_cells FROM usable),
$rank_views,
coded AS (
    SELECT incident_id, fold, label, feature_index, frequency_rank
    FROM training_cells JOIN ranks USING (feature, category) JOIN labels USING (primary_type)
),
vectors AS (
    SELECT incident_id, fold, label, list(frequency_rank::DOUBLE ORDER BY feature_index) AS features
    FROM coded
    GROUP BY ALL
),
fold_weights AS (
    SELECT
        smoothing,
        held_out,
        label,
        feature_index,
        ln(count(*) + smoothing) AS log_prior,
        sum(frequency_rank) + smoothing AS smoothed,
        ln(smoothed / sum(smoothed) OVER (PARTITION BY smoothing, held_out, label)) AS log_weight
    FROM coded, range(5) AS folds(held_out), unnest([0.1, 1, 10]::DOUBLE[]) AS smoothings(smoothing)
    WHERE fold <> held_out
    GROUP BY smoothing, held_out, label, feature_index
),
models AS (
    SELECT smoothing, held_out AS fold, label AS choice, log_prior, list(log_weight ORDER BY feature_index) AS slopes
    FROM fold_weights
    GROUP BY ALL
),
outcomes AS (
    SELECT
        smoothing,
        fold,
        label = arg_max(choice, (log_prior + list_dot_product(features, slopes), -choice)) AS is_right
    FROM vectors
    CROSS JOIN unnest([0.1, 1, 10]::DOUBLE[]) AS smoothings(smoothing)
    LEFT JOIN models USING (smoothing, fold)
    GROUP BY smoothing, fold, incident_id, label
)
SELECT smoothing, fold, count(*) AS n_test, count(*) FILTER (is_right) AS n_correct, n_correct / n_test AS accuracy
FROM outcomes
GROUP BY smoothing, fold
