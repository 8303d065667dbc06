WITH $incident_views,
counts AS (SELECT primary_type, week_day, "hour", count(*) AS n FROM dated GROUP BY ALL),
empty_cells AS (
    SELECT primary_type, week_day::INT, "hour"::INT, 0
    FROM (SELECT DISTINCT primary_type FROM dated), range(1, 8) AS d(week_day), range(24) AS h("hour")
)
SELECT
    primary_type,
    week_day,
    "hour",
    sum(n)::BIGINT AS n_incidents,
    n_incidents / sum(n_incidents) OVER (PARTITION BY primary_type) AS "share",
    n_incidents = max(n_incidents) OVER (PARTITION BY primary_type) AS is_peak
FROM (SELECT * FROM counts UNION ALL SELECT * FROM empty_cells)
GROUP BY primary_type, week_day, "hour"
