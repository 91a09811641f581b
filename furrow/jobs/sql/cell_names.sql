-- The standard name of each cell that is not blank.
-- uses: stripped_cells
SELECT raw,
    array_to_string(
        list_transform(
            regexp_extract_all(
                regexp_replace(stripped, '[\t-\r\x85\pZ]+', ' ', 'g'),
                '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'
            ),
            lambda run: upper(run[1]) || lower(run[2:])
        ),
        ''
    ) AS state
FROM stripped_cells
WHERE stripped <> ''
