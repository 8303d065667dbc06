WITH $incident_views,
all_days AS (SELECT unnest(generate_series(min(date_number), max(date_number)))::INT AS date_number FROM dated)
SELECT
    day(DATE '2001-01-01' + date_number)::INT AS month_day,
    count(DISTINCT date_number) AS n_days,
    count(incident_id) AS n_incidents,
    n_incidents / n_days AS per_day
FROM all_days LEFT JOIN dated USING (date_number)
GROUP BY 1
