-- Shape, null keys and duplicates of the panel, before and after collapsing.
-- uses: build_panel, collapse_panel
SELECT count(*) AS n_rows, 14 AS n_columns,
    count(*) - count(year) AS null_year,
    count(*) - count(state) AS null_state,
    count(*) - count(crop) AS null_crop,
    count(*) - count(DISTINCT (year, state, crop)) AS duplicate_rows,
    (SELECT count(*) FROM collapse_panel) AS collapsed_rows, 14 AS collapsed_columns,
    (SELECT count(*) - count(DISTINCT (year, state, crop)) FROM collapse_panel)
        AS collapsed_duplicate_rows
FROM build_panel
