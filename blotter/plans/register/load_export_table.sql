WITH $export_views,
updates AS (
    SELECT file_id, line_no, $time_of_date_text AS updated_on
    FROM (SELECT file_id, line_no, updated_text AS date_text FROM records)
)
SELECT incident_id, file_id, line_no, date_time, incident_year, primary_type, location_description, arrest
FROM record_calendar JOIN updates USING (file_id, line_no)
WHERE incident_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY incident_id ORDER BY updated_on DESC NULLS LAST, file_id DESC, line_no DESC) = 1
