WITH variants AS (
    SELECT * EXCLUDE (incident_id, updated_on), count(*) AS n, min(incident_id) AS first_id
    FROM incidents
    WHERE case_number IS NOT NULL
    GROUP BY ALL
)
SELECT case_number, sum(n)::BIGINT AS n_records, count(*) AS n_variants, min(first_id) AS first_incident_id
FROM variants
GROUP BY case_number
HAVING n_records > 1
