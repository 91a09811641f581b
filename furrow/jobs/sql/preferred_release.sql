-- The usable rows of the preferred adoption release.
-- uses: parsed_adoption_rows
SELECT *
FROM parsed_adoption_rows
WHERE pct IS NOT NULL AND crop IS NOT NULL AND trait IS NOT NULL
    AND file_name = (
        SELECT file_name
        FROM adoption_export
        WHERE file_name LIKE 'biotech-crops-all-tables-%.csv'
        ORDER BY file_name = 'biotech-crops-all-tables-2024.csv' DESC, file_name DESC
        LIMIT 1
    )
