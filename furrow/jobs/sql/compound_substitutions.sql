-- The shares that each compound passed to each other from one year to the next.
-- uses: compound_use
WITH shares AS (
    SELECT year, state, crop, compound,
        sum(pesticide_kg) / sum(sum(pesticide_kg)) OVER (PARTITION BY year, state, crop) AS share
    FROM compound_use
    GROUP BY year, state, crop, compound
),
changes AS (
    SELECT year, state, crop, compound, sum(share) AS change
    FROM (FROM shares UNION ALL SELECT year + 1, state, crop, compound, -share FROM shares)
    WHERE (year, state, crop) IN (SELECT (year, state, crop) FROM shares)
        AND (year - 1, state, crop) IN (SELECT (year, state, crop) FROM shares)
    GROUP BY ALL
),
gainers AS (
    SELECT *, change / sum(change) OVER (PARTITION BY year, state, crop) AS portion
    FROM changes
    WHERE change > 1e-9
),
flows AS (
    SELECT crop, l.compound AS from_compound, g.compound AS to_compound,
        count(*) AS n_comparisons, sum(-l.change * portion) AS share_moved
    FROM changes l
    JOIN gainers g USING (year, state, crop)
    WHERE l.change < -1e-9
    GROUP BY ALL
)
SELECT f.*, f.share_moved - coalesce(r.share_moved, 0) AS net_share
FROM flows f
LEFT JOIN flows r
    ON r.crop = f.crop AND r.from_compound = f.to_compound AND r.to_compound = f.from_compound
