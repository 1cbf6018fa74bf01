-- uses: points, boxes, candidates, nearest
SELECT split_part(accommodation_code, '-', 1) AS country, count(*) AS accommodations,
       count(*) FILTER (WHERE if_near_coast = 1) AS near_coast,
       count(*) FILTER (WHERE if_near_coast = 1) / count(*) AS near_coast_share
FROM nearest GROUP BY 1
