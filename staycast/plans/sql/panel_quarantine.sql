-- uses: current, confirmed, nights, caldays, facts, avail, panel, rules
SELECT accommodation_code, year, week, reason, availability, revenue, occupancy, total2018, total2019, accommodation_type
FROM (
  SELECT *, 'unavailable_but_booked' AS reason FROM rules WHERE r_unavailable_but_booked
  UNION ALL SELECT *, 'revenue_above_totals' FROM rules WHERE r_revenue_above_totals
  UNION ALL SELECT *, 'availability_missing' FROM rules WHERE r_availability_missing
  UNION ALL SELECT *, 'type_missing' FROM rules WHERE r_type_missing
)
