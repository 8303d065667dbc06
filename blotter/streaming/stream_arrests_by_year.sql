WITH $version_views
SELECT incident_year, arrest, count(*) AS n_incidents FROM current_versions WHERE is_reportable GROUP BY ALL
