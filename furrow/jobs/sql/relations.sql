-- The nine relations of adoption to an outcome.
SELECT crop, x,
    unnest(['erosion_sheet_rill_ton_acre_yr', 'pesticide_kg_per_ha', 'yield_bu_per_acre']) AS y
FROM (VALUES ('corn', 'ir_pct'), ('corn', 'ht_pct'), ('soybeans', 'ht_pct')) traits(crop, x)
