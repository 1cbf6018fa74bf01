SELECT split_part(accommodation_code, '-', 1) AS country, count(DISTINCT accommodation_code) AS accommodations
FROM accommodations GROUP BY 1
