timed_messages AS (
    SELECT DISTINCT *, ${time_of_date_text} AS date_time FROM incident_feed
),
messages AS (
    SELECT *, ${calendar_columns}, ${validity_columns} FROM timed_messages
)
