WITH $incident_views
SELECT
    grouping(primary_type) = 1 AS all_types,
    grouping(location_description) = 1 AS all_locations,
    grouping("hour") = 1 AS all_hours,
    primary_type,
    location_description,
    "hour",
    count(*) AS n_incidents,
    count(*) FILTER (arrest) AS n_arrests
FROM prepared
GROUP BY CUBE (primary_type, location_description, "hour")
HAVING count(*) > 0
