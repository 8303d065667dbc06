date_time::DATE AS incident_date,
year(date_time)::INT AS incident_year,
date_trunc('year', date_time)::DATE AS year_start,
lpad(year(date_time)::VARCHAR, 4, '0') AS year_label,
hour(date_time)::INT AS "hour",
(dayofweek(date_time) + 1)::INT AS week_day,
month(date_time)::INT AS month_of_year,
day(date_time)::INT AS month_day,
(date_time::DATE - DATE '2001-01-01')::INT AS date_number
