-- Kilograms per year, state and crop column.
-- uses: pesticide_cells
SELECT year, state, crop, sum(pesticide_kg) AS pesticide_kg_total,
    count(*) FILTER (status = 'number') AS n_values,
    count(*) FILTER (status = 'suppressed') AS n_suppressed
FROM pesticide_cells
WHERE status IN ('number', 'suppressed') AND year BETWEEN 2000 AND 2019
GROUP BY ALL
