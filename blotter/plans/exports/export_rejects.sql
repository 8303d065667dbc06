WITH $export_views
SELECT file_id, line_no, reason, line_text FROM body WHERE reason IS NOT NULL
