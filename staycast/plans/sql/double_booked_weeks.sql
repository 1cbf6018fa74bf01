-- uses: current, confirmed, nights, caldays
SELECT * FROM (
  SELECT n.accommodation_code, c.year, c.week, count(*) AS days_booked,
         count(DISTINCT n.date) AS distinct_nights, count(*) - count(DISTINCT n.date) AS overlap_nights,
         count(DISTINCT n.booking_id) AS bookings
  FROM nights n JOIN caldays c ON n.date = c.date
  GROUP BY n.accommodation_code, c.year, c.week
) WHERE overlap_nights > 0
