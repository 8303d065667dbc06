SELECT
    incident_id,
    CASE WHEN incidents.iucr IS NULL THEN 'missing_code'
         WHEN listed.iucr IS NULL THEN 'unknown_code'
         WHEN incidents.primary_type IS DISTINCT FROM listed.primary_type THEN 'type_mismatch'
         WHEN incidents.fbi_code IS DISTINCT FROM listed.fbi_code THEN 'class_mismatch'
    END AS reason,
    incidents.iucr,
    incidents.primary_type,
    incidents.fbi_code,
    listed.primary_type AS listed_type,
    listed.fbi_code AS listed_fbi_code
FROM incidents LEFT JOIN offense_codes AS listed ON incidents.iucr = listed.iucr
WHERE reason IS NOT NULL
