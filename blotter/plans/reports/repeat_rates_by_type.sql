WITH $incident_views,
gaps AS (
    SELECT
        primary_type,
        date_number - lag(date_number) OVER (PARTITION BY primary_type, block ORDER BY date_number) AS gap
    FROM dated
    WHERE block IS NOT NULL
)
SELECT
    primary_type,
    within_days,
    count(*) AS n_incidents,
    count(*) FILTER (gap <= within_days) AS n_repeats,
    n_repeats / n_incidents AS repeat_rate
FROM gaps, unnest([0, 7, 30, 365]) AS horizons(within_days)
GROUP BY primary_type, within_days
