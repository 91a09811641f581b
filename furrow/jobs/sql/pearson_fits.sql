-- Pearson's r of each relation: over all rows, within each state, and after detrending.
-- uses: relation_points
WITH residuals AS (
    SELECT crop, x, y, year,
        x_value - avg(x_value) OVER test - regr_slope(x_value, year) OVER test * time AS x_left,
        y_value - avg(y_value) OVER test - regr_slope(y_value, year) OVER test * time AS y_left
    FROM (SELECT *, year - avg(year) OVER (PARTITION BY crop, x, y) AS time FROM relation_points)
    WINDOW test AS (PARTITION BY crop, x, y)
    QUALIFY count(*) OVER test >= 4 AND count(DISTINCT year) OVER test >= 3
)
SELECT if(grouping(state) = 1, 'pooled', 'by_area') AS variant, state, crop, x, y,
    corr(x_value, y_value) AS r, count(*) - 2 AS freedom
FROM relation_points
GROUP BY crop, x, y, ROLLUP (state)
HAVING least(max(x_value) - min(x_value), max(y_value) - min(y_value)) > 1e-9
UNION ALL
SELECT 'detrended', NULL, crop, x, y, corr(x_left, y_left), count(*) - 3
FROM residuals
GROUP BY crop, x, y
HAVING sqrt(least(avg(x_left * x_left), avg(y_left * y_left))) > 1e-4
