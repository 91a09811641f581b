-- The rows with a compound, upper-cased, and a positive amount.
-- uses: ingest_pesticides
SELECT * REPLACE (upper(compound) AS compound)
FROM ingest_pesticides
WHERE compound IS NOT NULL AND pesticide_kg > 0
