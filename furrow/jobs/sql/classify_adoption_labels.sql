-- The crop and trait of every wording.
-- uses: parsed_adoption_rows
SELECT table_title, attribute_raw, crop, trait, count(*) AS n_rows,
    count(*) FILTER (is_national) AS n_national
FROM parsed_adoption_rows
GROUP BY ALL
