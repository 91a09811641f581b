-- The leading share and the sum of squared shares per key.
-- uses: compound_use
SELECT year, state, crop, count(*) AS n_compounds, max(share) AS top_share,
    sum(share * share) AS concentration
FROM (
    SELECT year, state, crop,
        sum(pesticide_kg) / sum(sum(pesticide_kg)) OVER (PARTITION BY year, state, crop) AS share
    FROM compound_use
    GROUP BY year, state, crop, compound
)
GROUP BY ALL
