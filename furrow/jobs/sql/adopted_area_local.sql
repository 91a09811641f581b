-- Hectares under each trait from the local rate, else the national one.
-- uses: ingest_acreage_yield, ingest_adoption, ingest_local_adoption
SELECT year, state, crop, hectares,
    coalesce(l.ht_pct, n.ht_pct) AS ht_pct,
    if(l.ht_pct IS NOT NULL, 'local', if(n.ht_pct IS NOT NULL, 'national', 'none')) AS ht_source,
    hectares * coalesce(l.ht_pct, n.ht_pct) / 100 AS ht_hectares_est,
    coalesce(l.ir_pct, n.ir_pct) AS ir_pct,
    if(l.ir_pct IS NOT NULL, 'local', if(n.ir_pct IS NOT NULL, 'national', 'none')) AS ir_source,
    hectares * coalesce(l.ir_pct, n.ir_pct) / 100 AS ir_hectares_est
FROM (SELECT year, state, crop, avg(hectares) AS hectares FROM ingest_acreage_yield GROUP BY ALL)
LEFT JOIN ingest_local_adoption l USING (year, state, crop)
LEFT JOIN ingest_adoption n USING (year, crop)
