-- Every figure of the audit and, if the panel passes it, of the four analyses.
-- uses: audit_panel, trend_series, adoption_intensity_pairs, adoption_erosion_path
-- uses: correlation_report
WITH figures AS (
    SELECT 'audit_panel' AS finding, *
    FROM (SELECT COLUMNS(*)::DOUBLE FROM audit_panel)
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(*)))
    UNION ALL BY NAME
    SELECT 'trend_series' AS finding, crop, year, metric AS measure, value FROM trend_series
    UNION ALL BY NAME
    SELECT 'adoption_intensity_pairs' AS finding, *
    FROM adoption_intensity_pairs
    UNPIVOT INCLUDE NULLS (value FOR measure IN (ht_pct, pesticide_kg_per_ha))
    UNION ALL BY NAME
    SELECT 'adoption_erosion_path' AS finding, *
    FROM adoption_erosion_path UNPIVOT INCLUDE NULLS (value FOR measure IN (ir_pct, erosion))
    UNION ALL BY NAME
    SELECT 'correlation_report' AS finding, *
    FROM (SELECT * REPLACE (n::DOUBLE AS n) FROM correlation_report)
    UNPIVOT INCLUDE NULLS (value FOR measure IN (r, p, n))
)
SELECT finding, crop, year, x, y, measure, value
FROM figures
WHERE finding = 'audit_panel' OR (
    SELECT null_year + null_state + null_crop + collapsed_duplicate_rows = 0 AND collapsed_rows > 0
    FROM audit_panel
)
