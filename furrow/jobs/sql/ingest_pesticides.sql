-- Kilograms by year, state, compound and crop.
-- uses: pesticide_amounts
SELECT year, state, compound, units, pesticide_kg, crop FROM pesticide_amounts
