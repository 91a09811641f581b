-- Every distinct year cell of each export.
-- uses: cell_years, survey_rows
SELECT source, year_raw, year, coalesce(year BETWEEN 2000 AND 2019, false) AS in_range,
    count(*) AS n_rows
FROM (
    SELECT source, year_raw FROM survey_rows
    UNION ALL SELECT 'adoption_export', year_raw FROM adoption_export
    UNION ALL SELECT 'pesticide_export', year_raw FROM pesticide_export
    UNION ALL SELECT 'erosion_export', year_raw FROM erosion_export
)
LEFT JOIN cell_years ON raw = year_raw
GROUP BY ALL
