-- uses: current, confirmed
SELECT country, CAST(date_trunc('month', arrival_date) AS DATE) AS arrival_month, count(*) AS bookings,
       avg(arrival_date - booking_date) AS mean_lead_days, min(arrival_date - booking_date) AS min_lead_days,
       max(arrival_date - booking_date) AS max_lead_days,
       count(*) FILTER (WHERE arrival_date - booking_date > 90) / count(*) AS share_far_ahead
FROM confirmed
WHERE arrival_date IS NOT NULL AND booking_date IS NOT NULL AND booking_date <= arrival_date
GROUP BY ALL
