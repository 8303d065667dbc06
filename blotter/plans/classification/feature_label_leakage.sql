WITH $incident_views,
cells AS (SELECT primary_type, $feature_cells FROM usable),
pairs AS (
    SELECT
        feature,
        count(*) AS n_pair,
        sum(n_pair) OVER (PARTITION BY feature) AS n_all,
        sum(n_pair) OVER (PARTITION BY feature, category) AS n_value,
        sum(n_pair) OVER (PARTITION BY feature, primary_type) AS n_type,
        row_number() OVER (PARTITION BY feature, category ORDER BY n_pair DESC) = 1 AS is_commonest
    FROM cells
    GROUP BY feature, category, primary_type
)
SELECT
    feature,
    (sum(n_pair) FILTER (is_commonest))::BIGINT AS n_correct,
    n_correct / sum(n_pair) AS lookup_accuracy,
    sum(n_pair / n_all * ln(n_pair * n_all / (n_value * n_type))) AS mutual_information
FROM pairs
GROUP BY feature
