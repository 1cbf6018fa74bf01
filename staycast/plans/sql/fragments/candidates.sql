candidates AS (
  SELECT b.accommodation_code, p.geometry_id, p.vertex_index, p.longitude, p.latitude,
         2 * 6371.0 * asin(least(sqrt(
            pow(sin((radians(p.latitude) - radians(b.latitude)) / 2), 2)
            + cos(radians(b.latitude)) * cos(radians(p.latitude))
              * pow(sin((radians(p.longitude) - radians(b.longitude)) / 2), 2)), 1.0)) AS distance_km
  FROM boxes b JOIN points p
    ON p.latitude BETWEEN b.lat_min AND b.lat_max AND p.longitude BETWEEN b.lon_min AND b.lon_max
)
