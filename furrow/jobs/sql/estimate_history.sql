-- Every version of each figure with its validity.
-- uses: survey_figures
WITH changes AS (
    SELECT *
    FROM (
        SELECT year, state, crop, metric, load_time, max(estimate) AS estimate
        FROM survey_figures
        WHERE load_time IS NOT NULL
        GROUP BY ALL
    )
    QUALIFY estimate IS DISTINCT FROM
        lag(estimate) OVER (PARTITION BY year, state, crop, metric ORDER BY load_time)
)
SELECT year, state, crop, metric, (row_number() OVER in_time)::INTEGER AS version, estimate,
    load_time AS valid_from, lead(load_time) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY year, state, crop, metric ORDER BY load_time)
