-- The yields with a modified z-score beyond 3.5.
-- uses: standardize_yield_survey
SELECT year, state, crop, yield_bu_per_acre, median_yield,
    median(abs(yield_bu_per_acre - median_yield)) OVER (PARTITION BY state, crop) AS mad,
    0.6745 * (yield_bu_per_acre - median_yield) / mad AS score
FROM (
    SELECT *, median(yield_bu_per_acre) OVER (PARTITION BY state, crop) AS median_yield
    FROM standardize_yield_survey
)
QUALIFY count(*) OVER (PARTITION BY state, crop) >= 5 AND mad > 1e-9 AND abs(score) > 3.5
