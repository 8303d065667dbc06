WITH $incident_views,
districts AS (
    SELECT district, count(*) AS n, avg(x) AS center_x, avg(y) AS center_y, var_pop(x) + var_pop(y) AS spread
    FROM points
    WHERE district IS NOT NULL
    GROUP BY district
),
distances AS (
    SELECT
        incident_id,
        points.district,
        points.district = districts.district AS is_own,
        n,
        (x - center_x) ^ 2 + (y - center_y) ^ 2 + spread AS mean_distance
    FROM points, districts
    WHERE points.district IS NOT NULL
),
scores AS (
    SELECT
        district,
        max(mean_distance * n / (n - 1)) FILTER (is_own AND n > 1) AS a,
        min(mean_distance) FILTER (NOT is_own) AS b,
        CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR a = b THEN 0 ELSE (b - a) / greatest(a, b) END AS score
    FROM distances
    GROUP BY incident_id, district
)
SELECT
    district,
    count(*) AS n_points,
    avg(score) AS silhouette,
    (SELECT avg(score) FROM scores) AS overall_silhouette
FROM scores
GROUP BY district
