SELECT * REPLACE (
    nullif(case_number, '') AS case_number,
    nullif(date_text, '') AS date_text,
    nullif(block, '') AS block,
    nullif(iucr, '') AS iucr,
    nullif(primary_type, '') AS primary_type,
    nullif(description, '') AS description,
    nullif(location_description, '') AS location_description,
    nullif(fbi_code, '') AS fbi_code
)
FROM incidents
