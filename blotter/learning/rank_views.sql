-- Needs `training_cells`: one row per training incident and feature.
ranks AS (
    SELECT
        feature,
        category,
        count(*) AS n_rows,
        (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) - 1)::INT AS frequency_rank
    FROM training_cells
    GROUP BY feature, category
),
labels AS (
    SELECT
        primary_type,
        count(*) AS n_rows,
        (row_number() OVER (ORDER BY count(*) DESC, primary_type) - 1)::INT AS label
    FROM training_cells
    WHERE feature_index = 0
    GROUP BY primary_type
),
weights AS (
    SELECT
        primary_type,
        feature_index,
        sum(frequency_rank)::BIGINT AS rank_sum,
        ln((rank_sum + 1) / sum(rank_sum + 1) OVER (PARTITION BY primary_type)) AS log_weight
    FROM training_cells JOIN ranks USING (feature, category)
    GROUP BY primary_type, feature_index
)
