coalesce(latitude IS NOT NULL AND longitude IS NOT NULL AND x_coordinate <> 0 AND y_coordinate <> 0, false)
    AS is_placed,
is_placed AND location_description IS NOT NULL AS is_reportable,
date_time IS NOT NULL AND location_description IS NOT NULL AND arrest IS NOT NULL AND domestic IS NOT NULL
    AND beat IS NOT NULL AND district IS NOT NULL AND ward IS NOT NULL AND community_area IS NOT NULL
    AND fbi_code IS NOT NULL AS has_features
