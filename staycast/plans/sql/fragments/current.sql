current AS (
  SELECT * EXCLUDE (rk, ties) FROM (
    SELECT *, count(*) OVER (PARTITION BY booking_id) AS ties FROM (
      SELECT *, CAST(count(*) OVER (PARTITION BY booking_id) AS INTEGER) AS versions,
             rank() OVER (PARTITION BY booking_id ORDER BY updated_at DESC, loaded_at DESC) AS rk
      FROM (SELECT DISTINCT * FROM bookings)
    ) WHERE rk = 1
  ) WHERE ties = 1
)
