SELECT accommodation_code, country, accommodation_type, number_of_persons, bedroom_count, bathroom_count,
       has_wifi, has_pool, has_private_pool, weeks_in_2019, total2019
FROM accommodations WHERE country = 'DE' AND weeks_in_2019 > 0 AND total2019 IS NOT NULL
