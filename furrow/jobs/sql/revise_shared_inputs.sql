-- The collapsed panel, marked where its adoption differs from that of the oldest release.
-- uses: collapse_panel, parsed_adoption_rows
WITH oldest AS (
    SELECT year, crop,
        avg(pct) FILTER (trait = 'ht') AS old_ht, avg(pct) FILTER (trait = 'ir') AS old_ir
    FROM parsed_adoption_rows
    WHERE is_national AND file_name = (
        SELECT min(file_name)
        FROM adoption_export
        WHERE file_name LIKE 'biotech-crops-all-tables-%.csv'
    )
    GROUP BY ALL
)
SELECT collapse_panel.*,
    CASE
        WHEN round(ht_pct, 9) IS DISTINCT FROM round(old_ht, 9) THEN 'updated'
        WHEN round(ir_pct, 9) IS DISTINCT FROM round(old_ir, 9) THEN 'updated'
        ELSE 'kept'
    END AS change_type
FROM collapse_panel
LEFT JOIN oldest USING (year, crop)
