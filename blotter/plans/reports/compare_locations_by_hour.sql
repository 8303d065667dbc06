WITH $incident_views
SELECT location_description, "hour", count(*) AS n_incidents
FROM prepared
WHERE location_description IN ('STREET', 'RESIDENCE')
GROUP BY ALL
