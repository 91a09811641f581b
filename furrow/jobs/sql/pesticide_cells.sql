-- Every filled crop cell with a year and a state. `arrival` numbers identical reports.
-- uses: cell_names, cell_numbers, cell_years, stripped_cells
SELECT y.year, n.state, nullif(c.stripped, '') AS compound, nullif(u.stripped, '') AS units,
    v.number AS pesticide_kg, p.crop, v.status, p.load_time, p.arrival
FROM (
    UNPIVOT (SELECT *, row_number() OVER (PARTITION BY raw) AS arrival FROM pesticide_export raw)
    ON COLUMNS(
        * EXCLUDE (state_fips_code, state_raw, compound, year_raw, units, load_time, arrival)
    )
    INTO NAME crop VALUE value_raw
) p
JOIN cell_years y ON y.raw = p.year_raw
JOIN cell_names n ON n.raw = p.state_raw
JOIN cell_numbers v ON v.raw = p.value_raw
LEFT JOIN stripped_cells c ON c.raw = p.compound
LEFT JOIN stripped_cells u ON u.raw = p.units
