-- The collapsed panel, marked with what the rows from 2015 on did to each key.
-- uses: collapse_panel, pesticide_amounts, survey_figures
WITH arrivals AS (
    SELECT year, state, crop, metric, coalesce(load_time >= '2015-01-01', false) AS later
    FROM (
        SELECT year, state, crop, metric, load_time FROM survey_figures
        UNION ALL SELECT year, state, crop, NULL, load_time FROM pesticide_amounts
    )
)
SELECT *
FROM collapse_panel
JOIN (
    SELECT year, state, crop,
        CASE
            WHEN count(DISTINCT metric) FILTER (NOT later) < 2 THEN 'inserted'
            WHEN bool_or(later) THEN 'updated'
            ELSE 'kept'
        END AS change_type
    FROM arrivals
    GROUP BY year, state, crop
) USING (year, state, crop)
