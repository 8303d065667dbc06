WITH $incident_views
SELECT year_start, arrest, year_label, count(*) AS n_incidents FROM prepared GROUP BY ALL
