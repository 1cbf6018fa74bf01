-- uses: current, confirmed, nights, caldays, facts
SELECT f.accommodation_code, f.country, f.year, f.week, a.availability, f.revenue, f.days_booked,
       f.occupancy, m.accommodation_type, m.total2018, m.total2019
FROM facts f
JOIN accommodations m ON m.accommodation_code = f.accommodation_code
LEFT JOIN (SELECT accommodation_code, year, week, max(availability) AS availability
           FROM availability GROUP BY ALL) a
  ON a.accommodation_code = f.accommodation_code AND a.year = f.year AND a.week = f.week
