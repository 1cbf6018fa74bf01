SELECT accommodation_code, 2020 AS year, CAST(w AS INTEGER) AS week, 1.0 AS availability, accommodation_type,
       number_of_persons, bedroom_count, bathroom_count, has_wifi, has_pool, latitude, longitude
FROM accommodations, range(1, 53) t(w)
