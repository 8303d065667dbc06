WITH $feed_views
SELECT
    incident_id, delivery_id, updated_on, date_text, primary_type, location_description, arrest,
    count(*) OVER (PARTITION BY incident_id) AS n_versions,
    min(published_at) OVER (PARTITION BY incident_id) AS first_published_at
FROM messages
QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC NULLS LAST, delivery_id DESC) = 1
