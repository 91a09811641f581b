-- Kilograms per key, with their rows and latest publication.
-- uses: pesticide_amounts
SELECT year, state, crop, sum(pesticide_kg) AS pesticide_kg_total, count(*) AS n_rows,
    max(load_time) AS last_load_time
FROM pesticide_amounts
GROUP BY ALL
