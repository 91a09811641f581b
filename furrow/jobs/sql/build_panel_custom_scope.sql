-- The collapsed panel for 1998 to 2022, with erosion for all registered areas.
-- uses: parsed_erosion_rows, pesticide_cells, preferred_release
-- uses: standardize_area_survey, standardize_yield_survey
WITH adoption AS (
    SELECT year, crop,
        avg(pct) FILTER (trait = 'ht') AS ht_pct, avg(pct) FILTER (trait = 'ir') AS ir_pct
    FROM preferred_release
    WHERE is_national
    GROUP BY ALL
),
erosion AS (
    SELECT year, state, erosion_sheet_rill_ton_acre_yr
    FROM parsed_erosion_rows
    WHERE failed_step = 7 AND state IN (SELECT area_name FROM reporting_areas)
),
totals AS (
    SELECT year, state, crop, sum(pesticide_kg) AS pesticide_kg_total
    FROM pesticide_cells
    GROUP BY ALL
),
panel AS (
    SELECT *,
        pesticide_kg_total / nullif(hectares, 0) AS pesticide_kg_per_ha,
        hectares * ht_pct / 100 AS ht_hectares_est,
        hectares * ir_pct / 100 AS ir_hectares_est
    FROM standardize_area_survey
    JOIN standardize_yield_survey USING (year, state, crop)
    LEFT JOIN adoption USING (year, crop)
    LEFT JOIN erosion USING (year, state)
    LEFT JOIN totals USING (year, state, crop)
    WHERE year BETWEEN 1998 AND 2022
)
SELECT year, state, crop, avg(COLUMNS(* EXCLUDE (year, state, crop))) FROM panel GROUP BY ALL
