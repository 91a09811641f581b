-- The usable survey rows of any year.
-- uses: parsed_survey_rows
SELECT *
FROM parsed_survey_rows
WHERE year IS NOT NULL AND state IS NOT NULL AND estimate IS NOT NULL
