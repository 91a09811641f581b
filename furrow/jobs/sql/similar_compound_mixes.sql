-- Similar states, by comparing all pairs.
-- uses: compound_use
WITH mixes AS (
    SELECT state, list(DISTINCT compound) AS mix FROM compound_use GROUP BY ALL HAVING len(mix) >= 5
)
SELECT a.state AS state_a, b.state AS state_b,
    len(list_intersect(a.mix, b.mix))::INTEGER AS n_shared,
    (len(a.mix) + len(b.mix) - n_shared)::INTEGER AS n_union,
    n_shared / n_union AS similarity
FROM mixes a
JOIN mixes b ON a.state < b.state
WHERE 10 * n_shared >= 7 * n_union
