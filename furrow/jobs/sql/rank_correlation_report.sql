-- Spearman's rho for the nine relations.
-- uses: relation_points, relations
WITH ranks AS (
    SELECT crop, x, y,
        (rank() OVER by_x + count(*) OVER by_x) / 2 AS u,
        (rank() OVER by_y + count(*) OVER by_y) / 2 AS v
    FROM relation_points
    WINDOW by_x AS (PARTITION BY crop, x, y ORDER BY round(x_value, 6)),
        by_y AS (PARTITION BY crop, x, y ORDER BY round(y_value, 6))
)
SELECT crop, x, y, if(max(u) > min(u) AND max(v) > min(v), corr(u, v), NULL) AS rho, count(u) AS n
FROM relations
LEFT JOIN ranks USING (crop, x, y)
GROUP BY crop, x, y
