winners AS (
    SELECT *, ${time_of_date_text} AS date_time
    FROM (SELECT * FROM incidents UNION ALL BY NAME SELECT * FROM incident_feed)
    QUALIFY row_number() OVER (
        PARTITION BY incident_id ORDER BY updated_on DESC NULLS LAST, delivery_id DESC NULLS LAST) = 1
),
current_versions AS (
    SELECT *, ${calendar_columns}, ${validity_columns} FROM winners
)
