-- The latest figure per key and metric.
-- uses: survey_figures
SELECT year, state, crop, metric, estimate, load_time
FROM survey_figures
QUALIFY row_number() OVER (
    PARTITION BY year, state, crop, metric ORDER BY load_time DESC NULLS LAST, estimate DESC
) = 1
