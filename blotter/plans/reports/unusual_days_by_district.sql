WITH $incident_views,
counts AS (
    SELECT
        district,
        incident_date,
        count(*) AS n_incidents,
        incident_date - min(incident_date) OVER (PARTITION BY district) AS n_days_before
    FROM dated
    WHERE district IS NOT NULL
    GROUP BY district, incident_date
)
SELECT
    today.district,
    today.incident_date,
    today.n_incidents,
    coalesce(sum(earlier.n_incidents), 0) / 28 AS expected,
    2 * (sqrt(today.n_incidents) - sqrt(expected)) AS score
FROM counts AS today
LEFT JOIN counts AS earlier
    ON earlier.district = today.district AND today.incident_date - earlier.incident_date BETWEEN 1 AND 28
WHERE today.n_days_before >= 28
GROUP BY today.district, today.incident_date, today.n_incidents
HAVING score >= 3
