WITH $export_views,
judged AS (
    SELECT
        *,
        CASE WHEN wanted IN ('date', 'updated_on') THEN if(($time_of_date_text) IS NULL, 'bad_time', NULL)
             WHEN wanted IN ('arrest', 'domestic') THEN if(as_flag IS NULL, 'bad_flag', NULL)
             WHEN CASE WHEN wanted = 'id' THEN as_integer IS NULL
                       WHEN wanted IN ('beat', 'district', 'ward', 'community_area')
                       THEN try_cast(as_integer AS INT) IS NULL
                       WHEN wanted IN ('x_coordinate', 'y_coordinate', 'latitude', 'longitude')
                       THEN isfinite(as_double) IS NOT TRUE
                  END
             THEN if(regexp_full_match(as_text, ' *[+-]?\d+(\.\d+)?[eE][+-]?\d+ *'), 'exponent', 'bad_number')
        END AS reason
    FROM (SELECT *, as_text AS date_text FROM cells)
    WHERE NOT regexp_full_match(as_text, ' *')
)
SELECT
    file_id,
    line_no,
    CASE wanted WHEN 'id' THEN 'incident_id' WHEN 'date' THEN 'date_text' ELSE wanted END AS column_name,
    as_text AS raw_value,
    reason
FROM judged
WHERE reason IS NOT NULL
