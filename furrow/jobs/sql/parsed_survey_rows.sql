-- Every survey row with what cleaning makes of its three cells.
-- uses: cell_names, cell_numbers, cell_years, survey_rows
SELECT s.*, y.year, n.state, v.number AS estimate, v.status
FROM survey_rows s
LEFT JOIN cell_years y ON y.raw = s.year_raw
LEFT JOIN cell_names n ON n.raw = s.state_raw
LEFT JOIN cell_numbers v ON v.raw = s.value_raw
