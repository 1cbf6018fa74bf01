nearest AS (
  SELECT a.accommodation_code,
         CASE WHEN c.accommodation_code IS NULL THEN 0 ELSE 1 END AS if_near_coast,
         c.distance_km AS distance_from_coast, c.longitude AS nearest_coastal_longitude,
         c.latitude AS nearest_coastal_latitude
  FROM accommodations a
  LEFT JOIN (
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY accommodation_code
                                   ORDER BY distance_km, longitude, latitude) AS rn
      FROM candidates) WHERE rn = 1
  ) c ON c.accommodation_code = a.accommodation_code
)
