WITH c AS (SELECT * FROM accommodations WHERE country = 'DE' AND weeks_in_2019 > 0 AND total2019 IS NOT NULL),
q AS (SELECT quantile_cont(total2019, 0.15) AS q15, quantile_cont(total2019, 0.85) AS q85 FROM c),
b AS (SELECT q15 - 4 * (q85 - q15) AS lo, q85 + 4 * (q85 - q15) AS hi FROM q)
SELECT accommodation_code, total2019, lo AS lower_bound, hi AS upper_bound,
       CASE WHEN total2019 < lo THEN lo WHEN total2019 > hi THEN hi ELSE total2019 END AS total2019_clipped,
       total2019 < lo OR total2019 > hi AS is_outlier
FROM c, b
