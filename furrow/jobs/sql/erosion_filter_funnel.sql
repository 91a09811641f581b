-- The rows that reach and that fail each erosion rule.
-- uses: parsed_erosion_rows
WITH outcomes AS (
    SELECT if(is_state, if(year BETWEEN 2000 AND 2019, failed_step, 2), 1) AS last_step
    FROM parsed_erosion_rows
)
SELECT step, outcome,
    (SELECT count(*) FROM outcomes WHERE last_step = step) AS n_rows,
    (SELECT count(*) FROM outcomes WHERE last_step >= step) AS n_reaching
FROM (
    VALUES (1, 'state'), (2, 'year'), (3, 'erosion_type'), (4, 'estimate_type'),
        (5, 'rate_category'), (6, 'estimate'), (7, 'kept')
) steps(step, outcome)
