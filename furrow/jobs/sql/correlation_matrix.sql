-- Pearson's r for every two measures.
-- uses: collapse_panel
WITH cells AS (
    SELECT * FROM collapse_panel
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (year, state, crop))))
),
points AS (
    SELECT crop, a.measure AS x, b.measure AS y,
        if(b.value IS NULL, NULL, a.value) AS u, if(a.value IS NULL, NULL, b.value) AS v
    FROM cells a
    JOIN cells b USING (year, state, crop)
    WHERE a.measure < b.measure
)
SELECT crop, x, y, if(least(max(u) - min(u), max(v) - min(v)) > 1e-9, corr(u, v), NULL) AS r,
    count(u) AS n
FROM points
GROUP BY crop, x, y
