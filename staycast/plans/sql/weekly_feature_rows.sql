-- uses: current, confirmed, nights, caldays, facts, avail, panel, rules, clean, trainable, points, boxes, candidates, nearest, parsed
SELECT t.accommodation_code, t.country, t.week, t.year, t.availability, t.accommodation_type,
       t.number_of_persons, t.bedroom_count, t.bathroom_count, t.has_wifi, t.has_pool, t.latitude,
       t.longitude, e.elevation, n.if_near_coast, coalesce(n.distance_from_coast, -999.0) AS distance_from_coast,
       t.price, t.revenue, t.occupancy
FROM trainable t
LEFT JOIN nearest n ON n.accommodation_code = t.accommodation_code
LEFT JOIN (SELECT accommodation_code, arg_max(elevation, (requested_at, elevation)) FILTER (WHERE has_elevation) AS elevation
           FROM parsed GROUP BY 1) e ON e.accommodation_code = t.accommodation_code
