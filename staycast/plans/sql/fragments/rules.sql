rules AS (
  SELECT *,
    coalesce(availability = 0 AND (occupancy > 0 OR revenue > 0), false) AS r_unavailable_but_booked,
    coalesce(year < 2020 AND revenue > total2018 + total2019, false) AS r_revenue_above_totals,
    availability IS NULL AS r_availability_missing,
    accommodation_type IS NULL AS r_type_missing
  FROM panel
)
