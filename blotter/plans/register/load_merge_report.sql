WITH $export_views,
updates AS (
    SELECT file_id, line_no, $time_of_date_text AS updated_on
    FROM (SELECT file_id, line_no, updated_text AS date_text FROM records)
),
versions AS (
    SELECT *, 0 AS origin FROM incidents
    UNION ALL BY NAME SELECT *, 1 AS origin FROM records JOIN updates USING (file_id, line_no)
    UNION ALL BY NAME SELECT *, 2 AS origin FROM incident_feed
),
winners AS (
    SELECT *, $time_of_date_text AS date_time FROM versions
    WHERE incident_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY incident_id
        ORDER BY updated_on DESC NULLS LAST, origin DESC, delivery_id DESC, file_id DESC, line_no DESC) = 1
),
stacked AS (
    SELECT origin, $report_cells FROM (SELECT *, $calendar_columns, $validity_columns FROM winners) WHERE is_reportable
)
SELECT
    report,
    series,
    bucket,
    count(*) AS n_incidents,
    count(*) FILTER (origin = 1) AS n_from_export,
    count(*) FILTER (origin = 2) AS n_from_feed
FROM stacked
WHERE report <> 'location_hour' OR series IN ('STREET', 'RESIDENCE')
GROUP BY ALL
