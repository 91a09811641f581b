-- The dropped survey rows with their reasons.
-- uses: parsed_survey_rows
SELECT source, year_raw, state_raw, value_raw, load_time,
    CASE
        WHEN year IS NULL THEN 'bad_year'
        WHEN state IS NULL THEN 'no_state'
        WHEN status = 'suppressed' THEN 'suppressed'
        ELSE 'bad_value'
    END AS reason
FROM parsed_survey_rows
WHERE year IS NULL OR state IS NULL OR estimate IS NULL
