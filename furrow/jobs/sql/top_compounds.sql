-- The five most used compounds of each state and crop.
-- uses: compound_use
SELECT state, crop,
    row_number() OVER (series ORDER BY round(pesticide_kg, 3) DESC, compound)::INTEGER AS position,
    compound, pesticide_kg, pesticide_kg / sum(pesticide_kg) OVER series AS share
FROM (
    SELECT state, crop, compound, sum(pesticide_kg) AS pesticide_kg FROM compound_use GROUP BY ALL
)
WINDOW series AS (PARTITION BY state, crop)
QUALIFY position <= 5
