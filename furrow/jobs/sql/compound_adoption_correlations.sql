-- Each compound's dose against adoption, with every zero dose written out.
-- uses: collapse_panel, ingest_pesticides
WITH amounts AS (
    SELECT year, state, crop, upper(compound) AS compound, sum(pesticide_kg) AS kg
    FROM ingest_pesticides
    WHERE compound IS NOT NULL
    GROUP BY ALL
),
doses AS (
    SELECT crop, compound, ht_pct, coalesce(kg, 0) / hectares AS dose
    FROM (SELECT DISTINCT crop, compound FROM amounts)
    LEFT JOIN (
        SELECT * FROM collapse_panel
        WHERE hectares > 0 AND ht_pct IS NOT NULL AND pesticide_kg_total IS NOT NULL
    ) USING (crop)
    LEFT JOIN amounts USING (year, state, crop, compound)
)
SELECT crop, compound, count(dose) AS n, avg(dose) AS mean_kg_per_ha,
    if(least(max(ht_pct) - min(ht_pct), max(dose) - min(dose)) > 1e-9, corr(ht_pct, dose), NULL)
        AS r
FROM doses
GROUP BY crop, compound
