-- uses: current, confirmed, nights, blocked
SELECT n.booking_id, n.accommodation_code, n.date, b.blocking_rows
FROM nights n JOIN (SELECT accommodation_code, date, count(*) AS blocking_rows FROM blocked GROUP BY ALL) b
  ON b.accommodation_code = n.accommodation_code AND b.date = n.date
