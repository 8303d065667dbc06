-- Needs the rank views and `test_cells`: one row per `row_id` and feature.
test_ranks AS (
    SELECT row_id, feature_index, coalesce(frequency_rank, n_known) AS frequency_rank
    FROM test_cells
    JOIN (SELECT feature, count(*) AS n_known FROM ranks GROUP BY feature) USING (feature)
    LEFT JOIN ranks USING (feature, category)
),
scores AS (
    SELECT row_id, primary_type, label, ln(n_rows + 1) + sum(frequency_rank * log_weight) AS score
    FROM test_ranks JOIN weights USING (feature_index) JOIN labels USING (primary_type)
    GROUP BY row_id, primary_type, label, n_rows
),
predictions AS (
    SELECT row_id, primary_type AS predicted_type
    FROM scores
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY score DESC, label) = 1
)
