-- The keys and hectares that each joined measure covers.
-- uses: collapse_panel
SELECT year, crop, measure, count(*) AS n_keys, count(value) AS n_present,
    coalesce(sum(hectares) FILTER (value IS NOT NULL), 0) / nullif(sum(hectares), 0)
        AS hectare_share
FROM collapse_panel
UNPIVOT INCLUDE NULLS (
    value FOR measure IN (ht_pct, ir_pct, erosion_sheet_rill_ton_acre_yr, pesticide_kg_per_ha)
)
GROUP BY ALL
