-- The sorted values of each key column.
-- uses: ingest_acreage_yield
SELECT dimension, label, count(*) AS n_keys,
    row_number() OVER (PARTITION BY dimension ORDER BY label) AS position
FROM (
    SELECT unnest(['year', 'state', 'crop']) AS dimension,
        unnest([year::TEXT, state, crop]) AS label
    FROM (SELECT DISTINCT year, state, crop FROM ingest_acreage_yield)
)
GROUP BY dimension, label
