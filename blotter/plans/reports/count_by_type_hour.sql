WITH $incident_views
SELECT primary_type, "hour", count(*) AS n_incidents FROM prepared GROUP BY ALL
