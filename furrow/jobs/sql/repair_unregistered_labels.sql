-- The collapsed panel of rows whose misspelt labels have taken their suggested names.
-- uses: cleaned_facts, collapse_panel, ingest_adoption, ingest_erosion, match_unregistered_labels
WITH facts AS (
    SELECT year, coalesce(suggested_name, f.state) AS state, crop, metric, amount,
        CASE WHEN suggested_name IS NOT NULL THEN f.state END AS former
    FROM cleaned_facts f
    LEFT JOIN match_unregistered_labels m ON m.state = f.state
),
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
moves AS (
    SELECT year, state, crop, count(former) AS n_repaired,
        coalesce(string_agg(DISTINCT former, '|' ORDER BY former), '') AS merged_labels
    FROM facts
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN (year, state, crop) NOT IN (SELECT (year, state, crop) FROM collapse_panel)
            THEN 'recovered'
        WHEN n_repaired > 0 THEN 'merged'
        ELSE 'kept'
    END AS change_type
FROM collapsed
JOIN moves USING (year, state, crop)
