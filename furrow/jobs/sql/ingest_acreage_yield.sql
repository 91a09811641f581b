-- Every pair of an area and a yield figure of the same key.
-- uses: standardize_area_survey, standardize_yield_survey
SELECT *
FROM standardize_area_survey
JOIN standardize_yield_survey USING (year, state, crop)
WHERE year BETWEEN 2000 AND 2019
