-- The nine tests on residuals from a time trend.
-- uses: pearson_tests, relation_sizes
SELECT crop, x, y, r, p, n
FROM relation_sizes
LEFT JOIN (SELECT * FROM pearson_tests WHERE variant = 'detrended') USING (crop, x, y)
