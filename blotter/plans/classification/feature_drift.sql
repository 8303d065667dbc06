WITH $incident_views, $feed_views,
both_sides AS (
    SELECT *, false AS is_delivered FROM usable
    UNION ALL BY NAME
    SELECT *, true AS is_delivered FROM messages WHERE is_placed AND has_features AND primary_type IS NOT NULL
),
cells AS (
    SELECT is_delivered, $feature_cells FROM both_sides
    UNION ALL
    SELECT is_delivered, 'primary_type', NULL, primary_type FROM both_sides
),
shares AS (
    SELECT
        feature,
        count(*) FILTER (NOT is_delivered) AS n_stored,
        count(*) FILTER (is_delivered) AS n_delivered,
        n_stored / nullif(sum(n_stored) OVER (PARTITION BY feature), 0) AS old_share,
        n_delivered / nullif(sum(n_delivered) OVER (PARTITION BY feature), 0) AS new_share
    FROM cells
    WHERE feature <> 'date_number'
    GROUP BY feature, category
)
SELECT
    feature,
    sum(abs(new_share - old_share)) / 2 AS distance,
    count(*) FILTER (n_stored = 0) AS n_unseen_values,
    sum(new_share * (n_stored = 0)::INT) AS unseen_share
FROM shares
GROUP BY feature
