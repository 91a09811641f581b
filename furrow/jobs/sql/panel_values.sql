-- The collapsed panel with one row per measure that has a value.
-- uses: collapse_panel
UNPIVOT (SELECT * FROM collapse_panel)
ON COLUMNS(* EXCLUDE (year, state, crop))
INTO NAME measure VALUE value
