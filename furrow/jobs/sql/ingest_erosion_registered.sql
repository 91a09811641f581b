-- Total sheet-and-rill rates of all registered areas.
-- uses: parsed_erosion_rows
SELECT year, state, erosion_sheet_rill_ton_acre_yr
FROM parsed_erosion_rows
WHERE failed_step = 7 AND state IN (SELECT area_name FROM reporting_areas)
    AND year BETWEEN 2000 AND 2019
