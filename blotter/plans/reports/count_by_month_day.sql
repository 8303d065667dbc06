WITH $incident_views
SELECT month_day, count(*) AS n_incidents FROM prepared GROUP BY ALL
