WITH $incident_views,
cells AS (
    SELECT
        incident_year,
        try_cast(floor(x / 500) AS INT) AS cell_x,
        try_cast(floor(y / 500) AS INT) AS cell_y,
        count(*) AS n
    FROM points
    WHERE date_time IS NOT NULL
    GROUP BY ALL
),
marked AS (
    SELECT incident_year + 1 AS incident_year, top_percent, cell_x, cell_y
    FROM cells, unnest([1, 5, 10]) AS budgets(top_percent)
    WHERE cell_x IS NOT NULL AND cell_y IS NOT NULL
    WINDOW in_year AS (PARTITION BY cells.incident_year, top_percent)
    QUALIFY rank() OVER (in_year ORDER BY n DESC) <= ceil(count(*) OVER in_year * top_percent / 100)
)
SELECT
    incident_year,
    top_percent,
    count(*) AS n_cells,
    coalesce(sum(n), 0)::BIGINT AS n_hits,
    n_points,
    n_hits / n_points AS hit_rate
FROM marked
JOIN (SELECT incident_year, sum(n)::BIGINT AS n_points FROM cells GROUP BY ALL) USING (incident_year)
LEFT JOIN cells USING (incident_year, cell_x, cell_y)
GROUP BY incident_year, top_percent, n_points
