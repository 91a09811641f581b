-- Mean erosion per survey year.
-- uses: collapse_panel
SELECT year, avg(erosion_sheet_rill_ton_acre_yr) AS erosion_sheet_rill_ton_acre_yr
FROM collapse_panel
WHERE erosion_sheet_rill_ton_acre_yr IS NOT NULL
GROUP BY ALL
