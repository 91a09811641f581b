-- The full panel, duplicates multiplied.
-- uses: ingest_acreage_yield, ingest_adoption, ingest_erosion, sum_pesticide
SELECT *,
    pesticide_kg_total / nullif(hectares, 0) AS pesticide_kg_per_ha,
    hectares * ht_pct / 100 AS ht_hectares_est,
    hectares * ir_pct / 100 AS ir_hectares_est
FROM ingest_acreage_yield
LEFT JOIN ingest_adoption USING (year, crop)
LEFT JOIN ingest_erosion USING (year, state)
LEFT JOIN sum_pesticide USING (year, state, crop)
