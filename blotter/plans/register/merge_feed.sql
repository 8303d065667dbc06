WITH $version_views
SELECT
    * EXCLUDE (published_at, date_time),
    CASE WHEN incident_id NOT IN (SELECT incident_id FROM incidents) THEN 'inserted'
         WHEN delivery_id IS NOT NULL THEN 'updated'
         ELSE 'kept'
    END AS outcome
FROM winners
