-- The area, yield and pesticide rows of the study in one table, with when each was published.
-- uses: pesticide_amounts, survey_figures
SELECT year, state, crop, metric, estimate AS amount, load_time
FROM survey_figures
WHERE year BETWEEN 2000 AND 2019
UNION ALL
SELECT year, state, crop, 'pesticide', pesticide_kg, load_time FROM pesticide_amounts
