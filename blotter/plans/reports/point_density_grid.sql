WITH $incident_views,
cells AS (
    SELECT
        try_cast(floor(x / 500) AS INT) AS cell_x,
        try_cast(floor(y / 500) AS INT) AS cell_y,
        count(*) AS n_points,
        avg(x) AS mean_x,
        avg(y) AS mean_y
    FROM points
    WHERE cell_x IS NOT NULL AND cell_y IS NOT NULL
    GROUP BY ALL
)
SELECT cells.*, sum(near.n_points)::BIGINT AS n_around
FROM cells
JOIN cells AS near
    ON near.cell_x BETWEEN cells.cell_x::BIGINT - 1 AND cells.cell_x::BIGINT + 1
    AND near.cell_y BETWEEN cells.cell_y::BIGINT - 1 AND cells.cell_y::BIGINT + 1
GROUP BY ALL
