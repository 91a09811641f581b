-- The cells that hold a year.
-- uses: cell_numbers
SELECT raw, try_cast(number AS INTEGER) AS year
FROM cell_numbers
WHERE NOT contains(raw, ',') AND number = floor(number) AND try_cast(number AS INTEGER) IS NOT NULL
