-- The rows that each relation uses.
-- uses: panel_values, relations
SELECT r.*, a.state, a.year, a.value AS x_value, b.value AS y_value
FROM relations r
JOIN panel_values a ON a.crop = r.crop AND a.measure = r.x
JOIN panel_values b ON b.crop = r.crop AND b.measure = r.y AND b.state = a.state AND b.year = a.year
