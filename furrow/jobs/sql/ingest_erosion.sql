-- Total sheet-and-rill rates of the 50 states.
-- uses: parsed_erosion_rows
SELECT year, state, erosion_sheet_rill_ton_acre_yr
FROM parsed_erosion_rows
WHERE failed_step = 7 AND is_state AND year BETWEEN 2000 AND 2019
