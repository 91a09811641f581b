-- The points of the five time charts.
-- uses: erosion_by_year, trend_by_year_crop
SELECT metric, crop, year, value
FROM trend_by_year_crop
UNPIVOT (value FOR metric IN (ht_pct, ir_pct, pesticide_kg_per_ha, yield_bu_per_acre))
WHERE metric <> 'ir_pct'
    OR crop IN (SELECT crop FROM trend_by_year_crop GROUP BY crop HAVING sum(ir_pct) <> 0)
UNION ALL
SELECT 'erosion_sheet_rill_ton_acre_yr', NULL, year, erosion_sheet_rill_ton_acre_yr
FROM erosion_by_year
