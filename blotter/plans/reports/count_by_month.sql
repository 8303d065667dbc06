WITH $incident_views
SELECT month_of_year, count(*) AS n_incidents FROM prepared GROUP BY ALL
