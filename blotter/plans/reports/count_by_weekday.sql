WITH $incident_views
SELECT week_day, count(*) AS n_incidents FROM prepared GROUP BY ALL
