-- The newest figure per cell.
-- uses: release_figures
SELECT *
FROM release_figures
QUALIFY file_name = max(file_name) OVER (PARTITION BY table_title, attribute, state, year)
