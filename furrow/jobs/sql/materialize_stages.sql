-- The shape, years and checksum of the four stages.
-- uses: ingest_acreage_yield, ingest_adoption, ingest_erosion, ingest_pesticides
SELECT 'gmo_adoption' AS stage, count(*) AS n_rows, 4 AS n_columns,
    min(year) AS first_year, max(year) AS last_year, sum(ht_pct) AS measure_sum
FROM ingest_adoption
UNION ALL
SELECT 'pesticides_le', count(*), 6, min(year), max(year), sum(pesticide_kg)
FROM ingest_pesticides
UNION ALL
SELECT 'acreage_yield', count(*), 7, min(year), max(year), sum(acres_harvested)
FROM ingest_acreage_yield
UNION ALL
SELECT 'erosion', count(*), 3, min(year), max(year), sum(erosion_sheet_rill_ton_acre_yr)
FROM ingest_erosion
