-- What each cell holds when it is read as a number.
-- uses: stripped_cells
SELECT raw, number,
    CASE
        WHEN stripped = '' THEN 'blank'
        WHEN stripped IN ('(D)', '(Z)', 'D', 'Z') THEN 'suppressed'
        WHEN number IS NULL THEN 'unparsable'
        ELSE 'number'
    END AS status
FROM (
    SELECT *, replace(stripped, ',', '') AS bare,
        CASE
            WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(bare AS DOUBLE))
            THEN try_cast(bare AS DOUBLE)
        END AS number
    FROM stripped_cells
)
