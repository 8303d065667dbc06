WITH $export_views,
stacked AS (SELECT $report_cells FROM record_calendar WHERE is_reportable)
SELECT report, series, bucket, count(*) AS n_incidents
FROM stacked
WHERE report <> 'location_hour' OR series IN ('STREET', 'RESIDENCE')
GROUP BY ALL
