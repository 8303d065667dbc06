WITH $incident_views
SELECT
    incident_year,
    count(*) AS n_all,
    count(*) FILTER (is_placed) AS n_placed,
    count(*) FILTER (is_reportable) AS n_reported,
    count(*) FILTER (is_reportable AND has_features AND primary_type IS NOT NULL) AS n_usable,
    n_usable / n_all AS usable_share
FROM calendar
GROUP BY incident_year
