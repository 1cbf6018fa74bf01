panel AS (
  SELECT p.*, m.accommodation_type, m.number_of_persons, m.bedroom_count, m.bathroom_count,
         m.has_wifi, m.has_pool, m.has_private_pool, m.latitude, m.longitude, m.price,
         m.total2018, m.total2019, m.weeks_in_2019
  FROM (
    SELECT accommodation_code, split_part(accommodation_code, '-', 1) AS country, year, week,
           coalesce(a.availability, 0.0) AS availability, coalesce(f.revenue, 0.0) AS revenue,
           coalesce(f.days_booked, 0) AS days_booked, coalesce(f.occupancy, 0.0) AS occupancy
    FROM facts f FULL JOIN avail a USING (accommodation_code, year, week)
  ) p
  LEFT JOIN accommodations m ON m.accommodation_code = p.accommodation_code AND m.country = p.country
)
