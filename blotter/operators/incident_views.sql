timed AS (
    SELECT *, ${time_of_date_text} AS date_time FROM incidents
),
calendar AS (
    SELECT *, ${calendar_columns}, ${validity_columns} FROM timed
),
prepared AS (SELECT * FROM calendar WHERE is_reportable),
dated AS (SELECT * FROM prepared WHERE date_time IS NOT NULL),
usable AS (SELECT * FROM prepared WHERE has_features AND primary_type IS NOT NULL),
points AS (
    SELECT *, x_coordinate AS x, y_coordinate AS y
    FROM calendar
    WHERE is_placed AND isfinite(x_coordinate) AND isfinite(y_coordinate)
)
