-- Erosion for every year from the nearest surveys on either side.
-- uses: ingest_erosion_registered
WITH surveys AS (
    SELECT state, year, avg(erosion_sheet_rill_ton_acre_yr) AS rate
    FROM ingest_erosion_registered
    GROUP BY ALL
)
SELECT g.state, g.year, a.year AS survey_year, a.rate AS carried,
    if(a.year = g.year, a.rate, a.rate + (b.rate - a.rate) * (g.year - a.year) / (b.year - a.year))
        AS interpolated
FROM (SELECT state, unnest(range(min(year), 2020))::INTEGER AS year FROM surveys GROUP BY state) g
ASOF JOIN surveys a ON a.state = g.state AND a.year <= g.year
ASOF LEFT JOIN surveys b ON b.state = g.state AND b.year > g.year
