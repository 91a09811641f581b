-- Volume and quality of pesticide reports per month of publication.
-- uses: cell_names, cell_numbers, cell_years
SELECT date_trunc('month', load_time)::DATE AS load_month, count(*) AS n_rows,
    count(*) FILTER (y.year IS NULL OR n.state IS NULL) AS n_bad_key,
    count(*) FILTER (c.status = 'suppressed' OR s.status = 'suppressed') AS n_suppressed,
    count(*) FILTER (y.year <= year(load_time) - 2) AS n_late
FROM pesticide_export p
LEFT JOIN cell_years y ON y.raw = p.year_raw
LEFT JOIN cell_names n ON n.raw = p.state_raw
LEFT JOIN cell_numbers c ON c.raw = p.corn
LEFT JOIN cell_numbers s ON s.raw = p.soybeans
GROUP BY ALL
