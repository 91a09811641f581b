-- Least-squares lines with standard errors clustered by year.
-- uses: relation_points, relation_sizes
WITH fits AS (
    SELECT crop, x, y, regr_slope(y_value, x_value) AS slope,
        regr_intercept(y_value, x_value) AS intercept, avg(x_value) AS x_mean
    FROM relation_points
    GROUP BY ALL
    HAVING max(x_value) - min(x_value) > 1e-9
),
yearly AS (
    SELECT crop, x, y, year, slope, intercept,
        sum((x_value - x_mean) * (y_value - intercept - slope * x_value)) AS score,
        sum(pow(x_value - x_mean, 2)) AS spread
    FROM relation_points
    LEFT JOIN fits USING (crop, x, y)
    GROUP BY ALL
)
SELECT crop, x, y, n, count(year)::INTEGER AS n_years, slope, intercept,
    if(n_years >= 3, sqrt(n_years / (n_years - 1) * sum(score * score)) / sum(spread), NULL)
        AS std_error
FROM relation_sizes
LEFT JOIN yearly USING (crop, x, y)
GROUP BY crop, x, y, n, slope, intercept
