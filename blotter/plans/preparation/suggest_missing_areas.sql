WITH areas AS (
    SELECT incident_id, column_name, block, area
    FROM incidents UNPIVOT INCLUDE NULLS (area FOR column_name IN (district, ward, community_area))
),
suggestions AS (
    SELECT column_name, block, area AS suggested, count(*) / sum(count(*)) OVER on_block AS agreement
    FROM areas
    WHERE area IS NOT NULL
    GROUP BY column_name, block, area
    WINDOW on_block AS (PARTITION BY column_name, block)
    QUALIFY row_number() OVER (on_block ORDER BY count(*) DESC, area) = 1
)
SELECT incident_id, column_name, block, suggested, agreement
FROM areas LEFT JOIN suggestions USING (column_name, block)
WHERE area IS NULL
