-- The number of rows that each relation uses.
-- uses: relation_points, relations
SELECT crop, x, y, count(x_value) AS n
FROM relations
LEFT JOIN relation_points USING (crop, x, y)
GROUP BY ALL
