-- The first five panel rows.
-- uses: build_panel
SELECT row_number() OVER (ORDER BY first_five)::INTEGER AS position, *
FROM (SELECT * FROM build_panel ORDER BY ALL NULLS LAST LIMIT 5) first_five
