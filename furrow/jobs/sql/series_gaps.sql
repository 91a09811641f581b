-- The runs of missing years inside each series.
-- uses: ingest_acreage_yield
SELECT state, crop, year + 1 AS first_missing,
    lead(year) OVER (PARTITION BY state, crop ORDER BY year) - 1 AS last_missing,
    last_missing - year AS n_years
FROM (SELECT DISTINCT year, state, crop FROM ingest_acreage_yield)
QUALIFY n_years > 0
