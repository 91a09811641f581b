-- Each adoption release's mean figure per cell.
-- uses: parsed_adoption_rows, stripped_cells
SELECT lower(coalesce(t.stripped, '')) AS table_title, lower(coalesce(a.stripped, '')) AS attribute,
    lower(coalesce(s.stripped, '')) AS state, year, avg(pct) AS pct, file_name
FROM parsed_adoption_rows r
LEFT JOIN stripped_cells t ON t.raw = r.table_title
LEFT JOIN stripped_cells a ON a.raw = r.attribute_raw
LEFT JOIN stripped_cells s ON s.raw = r.state_raw
WHERE file_name LIKE 'biotech-crops-all-tables-%.csv' AND year IS NOT NULL AND pct IS NOT NULL
GROUP BY ALL
