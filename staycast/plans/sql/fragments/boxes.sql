boxes AS (
  SELECT accommodation_code, latitude, longitude,
         latitude - degrees(30.0 / 6371.0) AS lat_min, latitude + degrees(30.0 / 6371.0) AS lat_max,
         longitude - degrees(asin(30.0 / 6371.0) / cos(radians(latitude))) AS lon_min,
         longitude + degrees(asin(30.0 / 6371.0) / cos(radians(latitude))) AS lon_max
  FROM accommodations WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)
