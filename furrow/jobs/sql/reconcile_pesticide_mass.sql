-- Where the kilograms of each year and crop go.
-- uses: ingest_acreage_yield, ingest_pesticides
SELECT year, crop, sum(pesticide_kg) AS kg_total,
    coalesce(sum(pesticide_kg) FILTER (matched), 0) AS kg_in_panel,
    coalesce(sum(pesticide_kg) FILTER (matched IS NULL), 0) AS kg_unmatched,
    coalesce(sum(pesticide_kg) FILTER (lower(units) IS DISTINCT FROM 'kg'), 0) AS kg_other_units,
    coalesce(sum(pesticide_kg) FILTER (compound IS NULL), 0) AS kg_no_compound
FROM ingest_pesticides
LEFT JOIN (SELECT DISTINCT year, state, crop, true AS matched FROM ingest_acreage_yield)
    USING (year, state, crop)
GROUP BY ALL
