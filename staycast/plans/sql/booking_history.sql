WITH rows AS (
  SELECT DISTINCT booking_id, updated_at, loaded_at, accommodation_code, booking_status, arrival_date, departure_date, amount
  FROM bookings
), latest AS (
  SELECT * FROM rows QUALIFY rank() OVER (PARTITION BY booking_id, updated_at ORDER BY loaded_at DESC) = 1
), states AS (
  SELECT * FROM latest QUALIFY count(*) OVER (PARTITION BY booking_id, updated_at) = 1
), starts AS (
  SELECT *, lag(updated_at) OVER w IS NULL
      OR accommodation_code IS DISTINCT FROM lag(accommodation_code) OVER w
      OR booking_status IS DISTINCT FROM lag(booking_status) OVER w
      OR arrival_date IS DISTINCT FROM lag(arrival_date) OVER w
      OR departure_date IS DISTINCT FROM lag(departure_date) OVER w
      OR amount IS DISTINCT FROM lag(amount) OVER w AS opens
  FROM states WINDOW w AS (PARTITION BY booking_id ORDER BY updated_at)
)
SELECT booking_id, CAST(row_number() OVER w AS INTEGER) AS period, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to,
       accommodation_code, booking_status, arrival_date, departure_date, amount
FROM starts WHERE opens WINDOW w AS (PARTITION BY booking_id ORDER BY updated_at)
