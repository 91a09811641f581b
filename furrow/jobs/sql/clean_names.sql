-- Every spelling of a state label with its standard name.
-- uses: cell_names, survey_rows
SELECT state_raw, state, count(*) AS n_rows
FROM (SELECT state_raw FROM survey_rows UNION ALL SELECT state_raw FROM pesticide_export)
LEFT JOIN cell_names ON raw = state_raw
WHERE state_raw IS NOT NULL
GROUP BY ALL
