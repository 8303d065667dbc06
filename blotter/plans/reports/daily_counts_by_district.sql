WITH $incident_views,
counts AS (
    SELECT district, date_number, count(*) AS n FROM dated WHERE district IS NOT NULL GROUP BY ALL
),
all_days AS (
    SELECT district, unnest(generate_series(min(date_number), max(date_number)))::INT AS date_number
    FROM counts
    GROUP BY district
)
SELECT
    district,
    DATE '2001-01-01' + date_number AS incident_date,
    date_number,
    coalesce(n, 0) AS n_incidents,
    avg(coalesce(n, 0)) OVER (PARTITION BY district ORDER BY date_number ROWS 27 PRECEDING) AS mean_28_days
FROM all_days LEFT JOIN counts USING (district, date_number)
