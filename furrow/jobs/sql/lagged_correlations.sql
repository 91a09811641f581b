-- Each outcome against adoption up to three years earlier.
-- uses: panel_values, relations
WITH tests AS (SELECT *, unnest([0, 1, 2, 3]) AS lag_years FROM relations),
points AS (
    SELECT t.*, a.value AS u, b.value AS v
    FROM tests t
    JOIN panel_values a ON a.crop = t.crop AND a.measure = t.x
    JOIN panel_values b
        ON b.crop = t.crop AND b.measure = t.y AND b.state = a.state AND b.year = a.year + lag_years
)
SELECT crop, x, y, lag_years,
    if(least(max(u) - min(u), max(v) - min(v)) > 1e-9, corr(u, v), NULL) AS r, count(u) AS n
FROM tests
LEFT JOIN points USING (crop, x, y, lag_years)
GROUP BY crop, x, y, lag_years
