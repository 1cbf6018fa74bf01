clean AS (
  SELECT * EXCLUDE (r_unavailable_but_booked, r_revenue_above_totals, r_availability_missing, r_type_missing)
  FROM rules
  WHERE NOT (r_unavailable_but_booked OR r_revenue_above_totals OR r_availability_missing OR r_type_missing)
)
