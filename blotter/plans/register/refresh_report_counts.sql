WITH $incident_views, $version_views
SELECT
    primary_type,
    "hour",
    count(*) FILTER (NOT is_after) AS n_before,
    count(*) FILTER (is_after) AS n_after,
    n_after - n_before AS n_change
FROM (
    SELECT primary_type, "hour", false AS is_after FROM prepared
    UNION ALL
    SELECT primary_type, "hour", true FROM current_versions WHERE is_reportable
)
GROUP BY primary_type, "hour"
