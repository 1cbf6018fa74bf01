-- uses: points
WITH houses AS (
  SELECT agency_house_id,
         arg_max(gps_latitude, (month, id)) FILTER (WHERE gps_latitude IS NOT NULL AND gps_longitude IS NOT NULL) AS latitude,
         arg_max(gps_longitude, (month, id)) FILTER (WHERE gps_latitude IS NOT NULL AND gps_longitude IS NOT NULL) AS longitude
  FROM partner_listings GROUP BY 1
),
hboxes AS (
  SELECT agency_house_id, latitude, longitude,
         latitude - degrees(30.0 / 6371.0) AS lat_min, latitude + degrees(30.0 / 6371.0) AS lat_max,
         longitude - degrees(asin(30.0 / 6371.0) / cos(radians(latitude))) AS lon_min,
         longitude + degrees(asin(30.0 / 6371.0) / cos(radians(latitude))) AS lon_max
  FROM houses WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
hcands AS (
  SELECT b.agency_house_id, p.longitude, p.latitude,
         2 * 6371.0 * asin(least(sqrt(
            pow(sin((radians(p.latitude) - radians(b.latitude)) / 2), 2)
            + cos(radians(b.latitude)) * cos(radians(p.latitude))
              * pow(sin((radians(p.longitude) - radians(b.longitude)) / 2), 2)), 1.0)) AS distance_km
  FROM hboxes b JOIN points p
    ON p.latitude BETWEEN b.lat_min AND b.lat_max AND p.longitude BETWEEN b.lon_min AND b.lon_max
),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY agency_house_id ORDER BY distance_km, longitude, latitude) AS rn
                 FROM hcands) WHERE rn = 1
)
SELECT h.agency_house_id, h.latitude, h.longitude,
       CASE WHEN b.agency_house_id IS NULL THEN 0 ELSE 1 END AS if_near_coast,
       b.distance_km AS distance_from_coast, b.longitude AS nearest_coastal_longitude,
       b.latitude AS nearest_coastal_latitude
FROM houses h LEFT JOIN best b USING (agency_house_id)
