-- uses: points, boxes, candidates, nearest
SELECT a.accommodation_code, a.country, a.latitude, a.longitude, n.if_near_coast, n.distance_from_coast,
       n.nearest_coastal_longitude, n.nearest_coastal_latitude
FROM accommodations a JOIN nearest n USING (accommodation_code)
