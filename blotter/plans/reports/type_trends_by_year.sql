WITH $incident_views,
yearly AS (
    SELECT
        primary_type,
        incident_year,
        count(*) AS n_incidents,
        count(*) FILTER (arrest) AS n_arrests,
        avg(arrest::INT) AS arrest_rate
    FROM dated
    GROUP BY ALL
)
SELECT
    yearly.*,
    coalesce(earlier.n_incidents, 0) AS n_previous,
    (yearly.n_incidents - earlier.n_incidents) / earlier.n_incidents AS growth
FROM yearly
LEFT JOIN yearly AS earlier
    ON earlier.primary_type IS NOT DISTINCT FROM yearly.primary_type
    AND earlier.incident_year = yearly.incident_year - 1
