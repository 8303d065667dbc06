WITH $incident_views,
counts AS (SELECT primary_type, location_description, count(*) AS n_incidents FROM prepared GROUP BY ALL)
SELECT
    *,
    rank() OVER (PARTITION BY primary_type ORDER BY n_incidents DESC)::INT AS count_rank,
    n_incidents / sum(n_incidents) OVER (PARTITION BY primary_type) AS "share",
    "share" / (sum(n_incidents) OVER (PARTITION BY location_description) / sum(n_incidents) OVER ()) AS lift
FROM counts
QUALIFY count_rank <= 5
