-- The keys with figures for only one metric.
-- uses: survey_figures
SELECT year, state, crop, if(min(metric) = 'area', 'yield', 'area') AS missing_side,
    count(*) AS n_rows
FROM survey_figures
WHERE year BETWEEN 2000 AND 2019
GROUP BY year, state, crop
HAVING count(DISTINCT metric) = 1
