-- A least-squares line per series.
-- uses: collapse_panel
SELECT state, crop, count(*)::INTEGER AS n_years, slope, level_2000,
    sqrt(avg(pow(yield_bu_per_acre - level_2000 - slope * (year - 2000), 2))) AS rmse
FROM collapse_panel
JOIN (
    SELECT state, crop, regr_slope(yield_bu_per_acre, year) AS slope,
        regr_intercept(yield_bu_per_acre, year - 2000) AS level_2000
    FROM collapse_panel
    GROUP BY ALL
    HAVING count(*) >= 3
) USING (state, crop)
GROUP BY state, crop, slope, level_2000
