WITH $incident_views
SELECT "hour", count(*) AS n_incidents FROM prepared GROUP BY ALL
