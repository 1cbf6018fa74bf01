facts AS (
  SELECT n.accommodation_code, split_part(n.accommodation_code, '-', 1) AS country, c.year, c.week,
         coalesce(sum(n.revenue), 0.0) AS revenue, count(*) AS days_booked,
         CAST(count(*) AS DOUBLE) / 7 AS occupancy
  FROM nights n JOIN caldays c ON n.date = c.date
  GROUP BY n.accommodation_code, c.year, c.week
)
