WITH categories AS (
    SELECT column_name, coalesce(category, '0') AS category, bool_and(in_feed) AS is_new
    FROM (
        SELECT primary_type, location_description, false AS in_feed FROM incidents
        UNION ALL
        SELECT primary_type, location_description, true FROM incident_feed
    ) UNPIVOT INCLUDE NULLS (category FOR column_name IN (primary_type, location_description))
    GROUP BY 1, 2
)
SELECT
    column_name,
    category,
    (row_number() OVER (PARTITION BY column_name ORDER BY is_new, category) - 1)::INT AS code,
    is_new
FROM categories
