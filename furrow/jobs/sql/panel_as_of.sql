-- Area, yield and pesticide use from the latest figures published by the start of 2015.
-- uses: pesticide_amounts, survey_figures
WITH latest AS (
    SELECT *
    FROM survey_figures
    WHERE load_time <= '2015-01-01' AND year BETWEEN 2000 AND 2019
    QUALIFY row_number() OVER (
        PARTITION BY year, state, crop, metric ORDER BY load_time DESC, estimate DESC
    ) = 1
)
SELECT year, state, crop, a.estimate AS acres_harvested, a.estimate * 0.40468564224 AS hectares,
    y.estimate AS yield_bu_per_acre, y.estimate / 0.40468564224 AS yield_bu_per_ha,
    pesticide_kg_total, pesticide_kg_total / nullif(hectares, 0) AS pesticide_kg_per_ha
FROM latest a
JOIN latest y USING (year, state, crop)
LEFT JOIN (
    SELECT year, state, crop, sum(pesticide_kg) AS pesticide_kg_total
    FROM pesticide_amounts
    WHERE load_time <= '2015-01-01'
    GROUP BY ALL
) USING (year, state, crop)
WHERE a.metric = 'area' AND y.metric = 'yield'
