WITH $incident_views,
counts AS (
    SELECT beat, block, primary_type, count(*) AS n
    FROM prepared
    WHERE beat IS NOT NULL AND block IS NOT NULL
    GROUP BY ALL
)
SELECT
    beat,
    block,
    sum(n)::BIGINT AS n_incidents,
    rank() OVER (PARTITION BY beat ORDER BY n_incidents DESC)::INT AS count_rank,
    n_incidents / sum(n_incidents) OVER (PARTITION BY beat) AS "share",
    first(primary_type ORDER BY n DESC, primary_type) FILTER (primary_type IS NOT NULL) AS top_type
FROM counts
GROUP BY beat, block
QUALIFY count_rank <= 3
