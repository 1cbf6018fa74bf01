WITH rated AS (
  SELECT accommodation_code, CASE WHEN latitude = 0 AND longitude = 0 THEN NULL ELSE latitude END AS lat, longitude AS lon,
         CASE WHEN weeks_in_2019 > 0 THEN total2019 / weeks_in_2019 END AS revenue_per_week
  FROM accommodations
), compared AS (
  SELECT a.accommodation_code, count(*) AS neighbours, median(b.revenue_per_week) AS neighbour_median
  FROM rated a JOIN rated b ON a.accommodation_code <> b.accommodation_code AND b.revenue_per_week IS NOT NULL
   AND 2 * 6371.0 * asin(least(sqrt(pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
         + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)), 1.0)) <= 30
  GROUP BY a.accommodation_code
)
SELECT accommodation_code, revenue_per_week, coalesce(neighbours, 0) AS neighbours, neighbour_median,
       CASE WHEN neighbour_median <> 0 THEN revenue_per_week / neighbour_median END AS ratio
FROM rated LEFT JOIN compared USING (accommodation_code)
