WITH a AS (SELECT split_part(accommodation_code, '-', 1) AS country, count(DISTINCT accommodation_code) AS n FROM accommodations GROUP BY 1),
b AS (SELECT split_part(accommodation_code, '-', 1) AS country, count(DISTINCT accommodation_code) AS n FROM bookings GROUP BY 1),
l AS (SELECT split_part(accommodation_code, '-', 1) AS country, count(DISTINCT accommodation_code) AS n FROM availability GROUP BY 1),
c AS (SELECT country FROM a UNION SELECT country FROM b UNION SELECT country FROM l)
SELECT c.country, coalesce(a.n, 0) AS accommodations, coalesce(b.n, 0) AS booked_codes, coalesce(l.n, 0) AS listed_codes
FROM c LEFT JOIN a USING (country) LEFT JOIN b USING (country) LEFT JOIN l USING (country)
