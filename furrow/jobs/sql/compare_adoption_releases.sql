-- The changes from each release to the next.
-- uses: release_figures
WITH steps AS (
    SELECT file_name AS newer, lag(file_name) OVER (ORDER BY file_name) AS older
    FROM (SELECT DISTINCT file_name FROM adoption_export)
    WHERE file_name LIKE 'biotech-crops-all-tables-%.csv'
    QUALIFY older IS NOT NULL
)
SELECT newer AS file_name, table_title, attribute, state, year,
    if(a.pct IS NULL, 'added', if(b.pct IS NULL, 'removed', 'revised')) AS change_type,
    a.pct AS old_pct, b.pct AS new_pct
FROM (SELECT * FROM release_figures JOIN steps ON file_name = older) a
FULL JOIN (SELECT * FROM release_figures JOIN steps ON file_name = newer) b
    USING (newer, table_title, attribute, state, year)
WHERE a.pct IS NULL OR b.pct IS NULL OR abs(a.pct - b.pct) > 1e-9
