-- Every erosion row, with the first of the rules 3 to 6 that it fails; 7 if it fails none.
-- uses: cell_numbers, cell_years, stripped_cells
SELECT y.year, a.stripped AS state, v.number AS erosion_sheet_rill_ton_acre_yr,
    a.stripped IN (
        'Alabama', 'Alaska', 'Arizona', 'Arkansas', 'California', 'Colorado', 'Connecticut',
        'Delaware', 'Florida', 'Georgia', 'Hawaii', 'Idaho', 'Illinois', 'Indiana', 'Iowa',
        'Kansas', 'Kentucky', 'Louisiana', 'Maine', 'Maryland', 'Massachusetts', 'Michigan',
        'Minnesota', 'Mississippi', 'Missouri', 'Montana', 'Nebraska', 'Nevada', 'New Hampshire',
        'New Jersey', 'New Mexico', 'New York', 'North Carolina', 'North Dakota', 'Ohio',
        'Oklahoma', 'Oregon', 'Pennsylvania', 'Rhode Island', 'South Carolina', 'South Dakota',
        'Tennessee', 'Texas', 'Utah', 'Vermont', 'Virginia', 'Washington', 'West Virginia',
        'Wisconsin', 'Wyoming'
    ) AS is_state,
    CASE
        WHEN (erosion_type ILIKE '%sheet%' AND erosion_type ILIKE '%rill%') IS NOT TRUE THEN 3
        WHEN (estimate_type ILIKE '%erosion%' AND estimate_type ILIKE '%rate%') IS NOT TRUE THEN 4
        WHEN (rate_category ILIKE '%total%') IS NOT TRUE THEN 5
        WHEN v.number IS NULL OR contains(estimate_raw, ',') THEN 6
        ELSE 7
    END AS failed_step
FROM erosion_export e
LEFT JOIN stripped_cells a ON a.raw = e.area_raw
LEFT JOIN cell_years y ON y.raw = e.year_raw
LEFT JOIN cell_numbers v ON v.raw = e.estimate_raw
