-- The nine Pearson tests.
-- uses: pearson_tests, relation_sizes
SELECT crop, x, y, r, p, n
FROM relation_sizes
LEFT JOIN (SELECT * FROM pearson_tests WHERE variant = 'pooled') USING (crop, x, y)
