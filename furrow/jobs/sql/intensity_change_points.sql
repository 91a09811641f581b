-- The cheapest cut of each series, by trying every cut.
-- uses: collapse_panel
WITH cuts AS (
    SELECT state, crop, count(*)::INTEGER AS n_years, list(year ORDER BY year) AS observed,
        list(pesticide_kg_per_ha ORDER BY year) AS levels, unnest(range(3, count(*) - 2)) AS cut
    FROM collapse_panel
    WHERE pesticide_kg_per_ha IS NOT NULL
    GROUP BY state, crop
    HAVING count(*) >= 8
),
cheapest AS (
    SELECT *,
        cut * list_var_pop(levels[:cut]) + (n_years - cut) * list_var_pop(levels[cut + 1:]) AS cost
    FROM cuts
    QUALIFY cost <= min(cost) OVER (PARTITION BY state, crop) + 1e-9
)
SELECT state, crop, n_years, observed[cut + 1] AS change_year,
    list_avg(levels[:cut]) AS mean_before, list_avg(levels[cut + 1:]) AS mean_after
FROM cheapest
QUALIFY cut = min(cut) OVER (PARTITION BY state, crop)
