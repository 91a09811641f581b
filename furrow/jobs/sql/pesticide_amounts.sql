-- The corn and soybean cells that hold a number.
-- uses: pesticide_cells
SELECT *
FROM pesticide_cells
WHERE crop IN ('corn', 'soybeans') AND status = 'number' AND year BETWEEN 2000 AND 2019
