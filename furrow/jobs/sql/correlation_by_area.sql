-- The nine tests within each state.
-- uses: collapse_panel, pearson_tests, relation_points, relations
SELECT state, crop, x, y, r, p, count(x_value) AS n
FROM (SELECT DISTINCT state, crop FROM collapse_panel)
JOIN relations USING (crop)
LEFT JOIN relation_points USING (state, crop, x, y)
LEFT JOIN pearson_tests USING (state, crop, x, y)
GROUP BY ALL
