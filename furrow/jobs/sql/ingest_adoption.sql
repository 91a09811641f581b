-- National adoption per year and crop.
-- uses: preferred_release
SELECT year, crop,
    avg(pct) FILTER (trait = 'ht') AS ht_pct, avg(pct) FILTER (trait = 'ir') AS ir_pct
FROM preferred_release
WHERE is_national AND year BETWEEN 2000 AND 2019
GROUP BY ALL
