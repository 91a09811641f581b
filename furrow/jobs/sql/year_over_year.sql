-- Ratios to the year before and five-year means, by a self-join.
-- uses: collapse_panel
SELECT p.year, p.state, p.crop,
    max(p.yield_bu_per_acre / nullif(q.yield_bu_per_acre, 0)) FILTER (q.year = p.year - 1)
        AS yield_ratio,
    max(p.pesticide_kg_per_ha / nullif(q.pesticide_kg_per_ha, 0)) FILTER (q.year = p.year - 1)
        AS intensity_ratio,
    count(*)::INTEGER AS n_years_5y,
    avg(q.yield_bu_per_acre) AS yield_mean_5y,
    avg(q.pesticide_kg_per_ha) AS intensity_mean_5y
FROM collapse_panel p
JOIN collapse_panel q
    ON q.state = p.state AND q.crop = p.crop AND q.year BETWEEN p.year - 4 AND p.year
GROUP BY p.year, p.state, p.crop
