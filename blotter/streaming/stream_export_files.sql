WITH $export_views
SELECT primary_type, "hour", count(*) AS n_incidents FROM record_calendar WHERE is_reportable GROUP BY ALL
