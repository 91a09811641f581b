-- Kilograms per key.
-- uses: ingest_pesticides
SELECT year, state, crop, sum(pesticide_kg) AS pesticide_kg_total
FROM ingest_pesticides
GROUP BY ALL
