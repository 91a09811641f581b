-- Adds the two-sided p-value, from the finite series for Student's t distribution.
-- uses: pearson_fits
SELECT variant, state, crop, x, y, r,
    1 - odd * 2 / pi() * asin(strength) - strength * coalesce(
        list_sum(list_transform(
            range(freedom // 2),
            lambda k: exp(lgamma(k + 0.5 + odd / 2) - lgamma(k + 1 + odd / 2)) / sqrt(pi())
                * pow(1 - strength * strength, k + odd / 2)
        )),
        0
    ) AS p
FROM (SELECT *, freedom % 2 AS odd, least(abs(r), 1) AS strength FROM pearson_fits)
