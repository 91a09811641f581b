-- The yearly means that have both adoption and intensity.
-- uses: trend_by_year_crop
SELECT year, crop, ht_pct, pesticide_kg_per_ha
FROM trend_by_year_crop
WHERE ht_pct IS NOT NULL AND pesticide_kg_per_ha IS NOT NULL
