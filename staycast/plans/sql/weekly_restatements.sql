WITH weeks AS (
  SELECT DISTINCT year, week, week_start, CAST(week_start + 7 AS TIMESTAMP) AS closed FROM week_calendar
), rows AS (
  SELECT booking_id, accommodation_code, booking_status, arrival_date, departure_date, amount, updated_at, loaded_at
  FROM (SELECT DISTINCT * FROM bookings)
), known AS (
  SELECT w.year, w.week, w.week_start, 1 AS reported, r.* FROM weeks w JOIN rows r ON r.loaded_at < w.closed
  UNION ALL
  SELECT w.year, w.week, w.week_start, 0, r.* FROM weeks w CROSS JOIN rows r
), latest AS (
  SELECT * FROM known
  QUALIFY rank() OVER (PARTITION BY week_start, year, week, reported, booking_id ORDER BY updated_at DESC, loaded_at DESC) = 1
), single AS (
  SELECT * FROM latest QUALIFY count(*) OVER (PARTITION BY week_start, year, week, reported, booking_id) = 1
), shares AS (
  SELECT accommodation_code, year, week, reported, amount / (departure_date - arrival_date) AS night,
         least(departure_date, week_start + 7) - greatest(arrival_date, week_start) AS days
  FROM single
  WHERE booking_status = 'BOOKING' AND departure_date > arrival_date AND arrival_date < week_start + 7 AND departure_date > week_start
    AND strpos(accommodation_code, '-') > 0
    AND split_part(accommodation_code, '-', 1) IN ('DE', 'FR', 'AT', 'IT', 'NL', 'ES', 'HR', 'DK')
), sums AS (
  SELECT accommodation_code, year, week,
         coalesce(sum(night * days) FILTER (WHERE reported = 1), 0.0) AS reported_revenue,
         coalesce(sum(night * days) FILTER (WHERE reported = 0), 0.0) AS final_revenue,
         CAST(coalesce(sum(days) FILTER (WHERE reported = 1), 0) AS BIGINT) AS reported_days,
         CAST(coalesce(sum(days) FILTER (WHERE reported = 0), 0) AS BIGINT) AS final_days
  FROM shares GROUP BY ALL
)
SELECT * FROM sums WHERE reported_days <> final_days OR abs(reported_revenue - final_revenue) > 0.00001
