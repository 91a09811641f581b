-- Yield figures per acre and per hectare.
-- uses: survey_figures
SELECT year, state, crop, estimate AS yield_bu_per_acre, estimate / 0.40468564224 AS yield_bu_per_ha
FROM survey_figures
WHERE metric = 'yield'
