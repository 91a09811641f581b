-- The duplicated panel keys with the rows that each source has for them.
-- uses: build_panel, ingest_erosion, standardize_area_survey, standardize_yield_survey
SELECT year, state, crop,
    (SELECT count(*) FROM standardize_area_survey s
        WHERE s.year = p.year AND s.state = p.state AND s.crop = p.crop) AS area_rows,
    (SELECT count(*) FROM standardize_yield_survey s
        WHERE s.year = p.year AND s.state = p.state AND s.crop = p.crop) AS yield_rows,
    (SELECT count(*) FROM ingest_erosion s
        WHERE s.year = p.year AND s.state = p.state) AS erosion_rows,
    count(*) AS panel_rows,
    min(acres_harvested) AS min_acres, max(acres_harvested) AS max_acres,
    min(yield_bu_per_acre) AS min_yield, max(yield_bu_per_acre) AS max_yield
FROM build_panel p
GROUP BY year, state, crop
HAVING count(*) > 1
