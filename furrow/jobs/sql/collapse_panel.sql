-- The mean of every measure per key.
-- uses: build_panel
SELECT year, state, crop, avg(COLUMNS(* EXCLUDE (year, state, crop))) FROM build_panel GROUP BY ALL
