SELECT booking_id, updated_at, loaded_at, reason FROM (
  SELECT b.*, unnest(CASE WHEN len(r) = 0 THEN ['ok'] ELSE r END) AS reason FROM (
    SELECT b.*, list_filter([
      CASE WHEN booking_status IS NULL OR booking_status NOT IN ('BOOKING', 'OPTION', 'CANCELLED') THEN 'status_unknown' END,
      CASE WHEN arrival_date IS NULL OR departure_date IS NULL THEN 'dates_missing' END,
      CASE WHEN arrival_date IS NOT NULL AND departure_date IS NOT NULL AND departure_date <= arrival_date THEN 'stay_not_positive' END,
      CASE WHEN amount IS NULL THEN 'amount_missing' END,
      CASE WHEN amount < 0 THEN 'amount_negative' END,
      CASE WHEN booking_date > arrival_date THEN 'booked_after_arrival' END,
      CASE WHEN b.accommodation_code NOT IN (SELECT accommodation_code FROM accommodations WHERE accommodation_code IS NOT NULL)
             OR b.accommodation_code IS NULL THEN 'unknown_accommodation' END
    ], lambda x: x IS NOT NULL) AS r
    FROM bookings b
  ) b
)
