-- Each area's own adoption per year and crop.
-- uses: cell_names, preferred_release
SELECT year, state, crop,
    avg(pct) FILTER (trait = 'ht') AS ht_pct, avg(pct) FILTER (trait = 'ir') AS ir_pct
FROM preferred_release
JOIN cell_names ON raw = state_raw
WHERE NOT is_national AND year BETWEEN 2000 AND 2019
GROUP BY ALL
