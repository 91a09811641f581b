-- District figures summed to states, regions and the country.
-- uses: collapse_panel
SELECT
    CASE grouping(state_name, farm_region) WHEN 1 THEN 'state' WHEN 2 THEN 'region' ELSE 'all' END
        AS level,
    coalesce(state_name, farm_region, 'all') AS name, year, crop, count(*) AS n_districts,
    sum(acres_harvested) AS acres_harvested,
    sum(acres_harvested * yield_bu_per_acre) AS production_bu,
    production_bu / nullif(sum(acres_harvested), 0) AS yield_bu_per_acre
FROM collapse_panel
JOIN (
    SELECT DISTINCT ON (area_name) *
    FROM reporting_areas
    JOIN us_states USING (state_id)
    WHERE area_kind = 'district'
    ORDER BY state_id
) ON state = area_name
GROUP BY year, crop, GROUPING SETS (state_name, farm_region, ())
