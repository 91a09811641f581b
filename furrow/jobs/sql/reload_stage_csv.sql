-- The pesticide stage summed up per compound and crop.
-- uses: ingest_pesticides
SELECT compound, crop, count(*) AS n_rows, count(DISTINCT state) AS n_states,
    min(year) AS first_year, max(year) AS last_year, sum(pesticide_kg) AS pesticide_kg
FROM ingest_pesticides
GROUP BY ALL
