-- Yearly figures with states weighted by area.
-- uses: collapse_panel
SELECT year, crop, sum(hectares) AS hectares,
    sum(acres_harvested * yield_bu_per_acre) AS production_bu,
    production_bu / nullif(sum(acres_harvested), 0) AS yield_bu_per_acre,
    sum(pesticide_kg_total) FILTER (treated) / sum(hectares) FILTER (treated) AS pesticide_kg_per_ha
FROM (SELECT *, pesticide_kg_total IS NOT NULL AND hectares > 0 AS treated FROM collapse_panel)
GROUP BY year, crop
