WITH rows AS (SELECT DISTINCT * FROM bookings),
times AS (
  SELECT month, days_before, CAST(month - days_before AS TIMESTAMP) AS at
  FROM (SELECT DISTINCT CAST(date_trunc('month', arrival_date) AS DATE) AS month FROM bookings WHERE arrival_date IS NOT NULL),
       (SELECT unnest([0, 30, 60, 90, 180]) AS days_before)
  UNION ALL
  SELECT DISTINCT CAST(date_trunc('month', arrival_date) AS DATE), -1, TIMESTAMP '9999-01-01' FROM bookings WHERE arrival_date IS NOT NULL
), relevant AS (SELECT DISTINCT booking_id, CAST(date_trunc('month', arrival_date) AS DATE) AS month FROM bookings WHERE arrival_date IS NOT NULL),
states AS (
  SELECT t.month, t.days_before, r.*, rank() OVER (PARTITION BY t.month, t.days_before, r.booking_id ORDER BY r.updated_at DESC, r.loaded_at DESC) AS rk
  FROM relevant m JOIN times t ON t.month = m.month JOIN rows r ON r.booking_id = m.booking_id AND r.updated_at <= t.at
), single AS (
  SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY month, days_before, booking_id) AS ties FROM states WHERE rk = 1)
  WHERE ties = 1 AND booking_status = 'BOOKING' AND date_trunc('month', arrival_date) = month
), sums AS (
  SELECT split_part(accommodation_code, '-', 1) AS country, month, days_before, count(*) AS bookings, coalesce(sum(amount), 0) AS amount
  FROM single GROUP BY ALL
)
SELECT k.country, k.month, CAST(d.days_before AS INTEGER) AS days_before, coalesce(s.bookings, 0) AS bookings, coalesce(s.amount, 0) AS amount,
       coalesce(f.bookings, 0) AS final_bookings, coalesce(f.amount, 0) AS final_amount
FROM (SELECT DISTINCT country, month FROM sums) k CROSS JOIN (SELECT unnest([0, 30, 60, 90, 180]) AS days_before) d
LEFT JOIN sums s ON s.country = k.country AND s.month = k.month AND s.days_before = d.days_before
LEFT JOIN sums f ON f.country = k.country AND f.month = k.month AND f.days_before = -1
