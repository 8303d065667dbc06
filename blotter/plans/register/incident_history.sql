WITH versions AS (
    SELECT *, NULL::BIGINT AS delivery_id FROM incidents
    UNION ALL BY NAME SELECT DISTINCT * EXCLUDE (published_at) FROM incident_feed
),
contents AS (
    SELECT *, row(*COLUMNS(* EXCLUDE (updated_on, delivery_id))) AS content FROM versions
),
changes AS (
    SELECT * FROM contents
    QUALIFY content IS DISTINCT FROM lag(content) OVER (
        PARTITION BY incident_id ORDER BY updated_on NULLS FIRST, delivery_id NULLS FIRST)
)
SELECT
    incident_id,
    (row_number() OVER in_time)::INT AS version_no,
    delivery_id,
    updated_on AS valid_from,
    lead(updated_on) OVER in_time AS valid_to,
    lead(incident_id) OVER in_time IS NULL AS is_current,
    date_text,
    primary_type,
    location_description,
    arrest
FROM changes
WINDOW in_time AS (PARTITION BY incident_id ORDER BY updated_on NULLS FIRST, delivery_id NULLS FIRST)
