-- Every adoption row with its year, number, crop and trait, and whether it is national.
-- uses: cell_numbers, cell_years, stripped_cells
SELECT a.*, y.year, v.number AS pct,
    CASE
        WHEN lower(table_title) LIKE '%corn%' OR lower(attribute_raw) LIKE '%corn%' THEN 'corn'
        WHEN lower(table_title) LIKE '%soy%' OR lower(attribute_raw) LIKE '%soy%' THEN 'soybeans'
    END AS crop,
    CASE
        WHEN lower(attribute_raw) LIKE '%herbicide%' THEN 'ht'
        WHEN lower(attribute_raw) LIKE '%insect%' OR lower(attribute_raw) LIKE '%bt%' THEN 'ir'
    END AS trait,
    regexp_matches(
        lower(coalesce(s.stripped, '')),
        '^all$|^total$|united states|(^|[^\pL\pN_])u\.?s($|[^\pL\pN_])'
    ) AS is_national
FROM adoption_export a
LEFT JOIN cell_years y ON y.raw = a.year_raw
LEFT JOIN cell_numbers v ON v.raw = a.value_raw
LEFT JOIN stripped_cells s ON s.raw = a.state_raw
