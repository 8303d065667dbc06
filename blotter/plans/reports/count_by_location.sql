WITH $incident_views
SELECT
    location_description,
    count(*) AS n_incidents,
    rank() OVER (ORDER BY count(*) DESC)::INT AS count_rank
FROM prepared
GROUP BY location_description
