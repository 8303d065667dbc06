WITH $feed_views
SELECT
    incident_date,
    district,
    count(*) AS n_messages,
    count(DISTINCT incident_id) AS n_incidents,
    count(*) FILTER (published_at::DATE - incident_date > 7) AS n_late
FROM messages
WHERE is_reportable AND date_time IS NOT NULL
GROUP BY ALL
