-- Corn's adoption and erosion per survey year.
-- uses: collapse_panel
SELECT year, avg(ir_pct) AS ir_pct, avg(erosion_sheet_rill_ton_acre_yr) AS erosion
FROM collapse_panel
WHERE crop = 'corn' AND erosion_sheet_rill_ton_acre_yr IS NOT NULL
GROUP BY ALL
