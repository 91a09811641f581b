-- The five states that move each correlation most, by refitting without every state.
-- uses: pearson_fits, relation_points
WITH refits AS (
    SELECT crop, x, y, s.state, n_rows, corr(x_value, y_value) AS r_without
    FROM (SELECT crop, x, y, state, count(*) AS n_rows FROM relation_points GROUP BY ALL) s
    JOIN relation_points p USING (crop, x, y)
    WHERE p.state <> s.state
    GROUP BY ALL
    HAVING least(max(x_value) - min(x_value), max(y_value) - min(y_value)) > 1e-9
)
SELECT crop, x, y, (row_number() OVER by_change)::INTEGER AS position, refits.state, n_rows,
    r, r_without
FROM refits
JOIN pearson_fits USING (crop, x, y)
WHERE variant = 'pooled'
WINDOW by_change AS (
    PARTITION BY crop, x, y ORDER BY round(abs(r_without - r), 9) DESC, refits.state
)
QUALIFY position <= 5
