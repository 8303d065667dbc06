WITH filled AS (
    SELECT
        incident_id,
        coalesce(primary_type, '0') AS primary_type,
        coalesce(location_description, '0') AS location_description,
        coalesce(block, '0') AS block
    FROM incidents
)
SELECT
    incident_id,
    (dense_rank() OVER (ORDER BY primary_type) - 1)::INT AS type_code,
    (dense_rank() OVER (ORDER BY location_description) - 1)::INT AS location_code,
    (dense_rank() OVER (ORDER BY block) - 1)::INT AS block_code,
    primary_type,
    location_description,
    block
FROM filled
