-- Every distinct text cell of the exports, with Unicode white space taken off its ends.
-- uses: survey_rows
SELECT DISTINCT raw, regexp_replace(raw, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped
FROM (
    SELECT unnest([year_raw, state_raw, value_raw]) AS raw FROM survey_rows
    UNION ALL SELECT unnest([*COLUMNS(* EXCLUDE load_time)]) FROM pesticide_export
    UNION ALL SELECT unnest([*COLUMNS(*)]) FROM adoption_export
    UNION ALL SELECT unnest([*COLUMNS(*)]) FROM erosion_export
)
WHERE raw IS NOT NULL
