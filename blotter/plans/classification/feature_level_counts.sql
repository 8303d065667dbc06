WITH $incident_views,
level_counts AS (
    SELECT count(DISTINCT [COLUMNS(*)])
    FROM (
        SELECT
            location_description, arrest, domestic, beat, district, ward, community_area, fbi_code,
            "hour", week_day, month_of_year, month_day, date_number
        FROM prepared
    )
)
SELECT * FROM (UNPIVOT level_counts ON COLUMNS(*) INTO NAME feature VALUE level_count)
