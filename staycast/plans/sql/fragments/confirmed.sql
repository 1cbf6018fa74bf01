confirmed AS (
  SELECT booking_id, accommodation_code, split_part(accommodation_code, '-', 1) AS country,
         arrival_date, departure_date, booking_date, amount
  FROM current
  WHERE booking_status = 'BOOKING' AND strpos(accommodation_code, '-') > 0
    AND split_part(accommodation_code, '-', 1) IN ('DE', 'FR', 'AT', 'IT', 'NL', 'ES', 'HR', 'DK')
)
