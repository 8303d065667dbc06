WITH $incident_views,
centers AS (
    SELECT district AS nearest_district, avg(x) AS center_x, avg(y) AS center_y
    FROM points
    WHERE district IS NOT NULL
    GROUP BY district
)
SELECT incident_id, district, nearest_district, sqrt((x - center_x) ^ 2 + (y - center_y) ^ 2) AS distance
FROM points LEFT JOIN centers ON true
QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY distance, nearest_district) = 1
