-- The nearest registered name to each unregistered one, by comparing all of them.
-- uses: clean_names
-- levenshtein counts bytes, so the characters of each pair are first renamed to single bytes.
WITH unknown AS (
    SELECT state, sum(n_rows)::BIGINT AS n_rows
    FROM clean_names
    WHERE state IS NOT NULL AND state NOT IN (SELECT area_name FROM reporting_areas)
    GROUP BY ALL
),
compared AS (
    SELECT state, area_name,
        levenshtein(translate(state, used, bytes), translate(area_name, used, bytes)) AS distance
    FROM (
        SELECT state, area_name,
            array_to_string(list_distinct(string_split(state || area_name, '')), '') AS used,
            array_to_string(list_transform(range(1, 128), lambda n: chr(n::INTEGER)), '') AS bytes
        FROM unknown
        JOIN reporting_areas ON abs(length(state) - length(area_name)) <= 2
        WHERE levenshtein(state, area_name) <= 8
    )
)
SELECT u.state, n_rows, area_name AS suggested_name, distance::INTEGER AS distance
FROM unknown u
LEFT JOIN compared c ON c.state = u.state AND distance <= 2
QUALIFY row_number() OVER (PARTITION BY u.state ORDER BY distance, area_name) = 1
