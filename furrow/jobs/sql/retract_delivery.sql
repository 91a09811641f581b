-- A fresh build without the rows published in 2015, beside every key of the build with them.
-- uses: cleaned_facts, collapse_panel, ingest_adoption, ingest_erosion
WITH facts AS (FROM cleaned_facts WHERE year(load_time) IS DISTINCT FROM 2015),
totals AS (
    SELECT year, state, crop, sum(amount) AS kg FROM facts WHERE metric = 'pesticide' GROUP BY ALL
),
collapsed AS (
    SELECT year, state, crop, avg(acres) AS acres_harvested, avg(ha) AS hectares,
        avg(bushels) AS yield_bu_per_acre, avg(bushels / 0.40468564224) AS yield_bu_per_ha,
        avg(ht_pct) AS ht_pct, avg(ir_pct) AS ir_pct,
        avg(erosion_sheet_rill_ton_acre_yr) AS erosion_sheet_rill_ton_acre_yr,
        avg(kg) AS pesticide_kg_total, avg(kg / nullif(ha, 0)) AS pesticide_kg_per_ha,
        avg(ha * ht_pct / 100) AS ht_hectares_est, avg(ha * ir_pct / 100) AS ir_hectares_est
    FROM (
        SELECT year, state, crop, amount AS acres, amount * 0.40468564224 AS ha
        FROM facts
        WHERE metric = 'area'
    )
    JOIN (SELECT year, state, crop, amount AS bushels FROM facts WHERE metric = 'yield')
        USING (year, state, crop)
    LEFT JOIN totals USING (year, state, crop)
    LEFT JOIN ingest_adoption USING (year, crop)
    LEFT JOIN ingest_erosion USING (year, state)
    GROUP BY year, state, crop
),
earlier_keys AS (
    SELECT year, state, crop, bool_or(year(load_time) = 2015) AS touched,
        (year, state, crop) IN (SELECT (year, state, crop) FROM collapse_panel) AS in_panel,
        bool_or(metric = 'pesticide') AS in_totals
    FROM cleaned_facts
    GROUP BY year, state, crop
)
SELECT * EXCLUDE (touched, in_panel, in_totals, kg), kg AS stored_kg,
    CASE
        WHEN NOT in_panel THEN 'totals_only'
        WHEN hectares IS NULL THEN 'deleted'
        WHEN touched THEN 'updated'
        ELSE 'kept'
    END AS change_type
FROM earlier_keys
LEFT JOIN collapsed USING (year, state, crop)
LEFT JOIN totals USING (year, state, crop)
WHERE in_panel OR in_totals
