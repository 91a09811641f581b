-- The cleaned rows of each distinct report.
-- uses: pesticide_amounts
SELECT year, state, compound, units, pesticide_kg, crop FROM pesticide_amounts WHERE arrival = 1
