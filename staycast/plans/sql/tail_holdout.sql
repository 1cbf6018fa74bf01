SELECT accommodation_code, row_number() OVER (ORDER BY accommodation_code DESC) <= 200 AS is_holdout
FROM accommodations WHERE country = 'DE' AND weeks_in_2019 > 0 AND total2019 IS NOT NULL
