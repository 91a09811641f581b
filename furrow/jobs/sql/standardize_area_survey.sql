-- Area figures in acres and hectares.
-- uses: survey_figures
SELECT year, state, crop, estimate AS acres_harvested, estimate * 0.40468564224 AS hectares
FROM survey_figures
WHERE metric = 'area'
