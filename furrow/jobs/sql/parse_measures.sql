-- Every distinct survey value with its status and number.
-- uses: cell_numbers, survey_rows
SELECT value_raw, status, number, count(*) AS n_rows
FROM survey_rows
JOIN cell_numbers ON raw = value_raw
GROUP BY ALL
