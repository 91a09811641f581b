-- Yearly means over the complete series.
-- uses: collapse_panel
SELECT year, crop, count(*) AS n_states, avg(ht_pct) AS ht_pct, avg(ir_pct) AS ir_pct,
    avg(pesticide_kg_per_ha) AS pesticide_kg_per_ha, avg(yield_bu_per_acre) AS yield_bu_per_acre,
    avg(erosion_sheet_rill_ton_acre_yr) AS erosion_sheet_rill_ton_acre_yr
FROM collapse_panel
JOIN (SELECT state, crop FROM collapse_panel GROUP BY ALL HAVING count(*) = 20) USING (state, crop)
GROUP BY ALL
