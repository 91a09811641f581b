-- Each year's change in intensity, split with explicit weights.
-- uses: collapse_panel
SELECT year, crop, count(*) AS n_states,
    sum(w0 * i0) AS previous_kg_per_ha, sum(w1 * i1) AS current_kg_per_ha,
    sum((w0 + w1) / 2 * (i1 - i0)) AS within_change, sum((i0 + i1) / 2 * (w1 - w0)) AS shift_change
FROM (
    SELECT b.year, b.crop, a.pesticide_kg_per_ha AS i0, b.pesticide_kg_per_ha AS i1,
        a.hectares / sum(a.hectares) OVER (PARTITION BY b.year, b.crop) AS w0,
        b.hectares / sum(b.hectares) OVER (PARTITION BY b.year, b.crop) AS w1
    FROM collapse_panel a
    JOIN collapse_panel b ON a.state = b.state AND a.crop = b.crop AND a.year = b.year - 1
    WHERE a.hectares > 0 AND b.hectares > 0 AND i0 IS NOT NULL AND i1 IS NOT NULL
)
GROUP BY ALL
