-- uses: current
SELECT split_part(accommodation_code, '-', 1) AS country,
       CAST(date_trunc('month', arrival_date) AS DATE) AS arrival_month,
       count(*) AS bookings,
       count(*) FILTER (WHERE booking_status = 'BOOKING') AS confirmed,
       count(*) FILTER (WHERE booking_status = 'OPTION') AS options,
       count(*) FILTER (WHERE booking_status = 'CANCELLED') AS cancelled,
       count(*) FILTER (WHERE booking_status IS NULL OR booking_status NOT IN ('BOOKING', 'OPTION', 'CANCELLED')) AS other_status,
       CASE WHEN count(*) FILTER (WHERE booking_status IN ('BOOKING', 'OPTION', 'CANCELLED')) > 0
            THEN count(*) FILTER (WHERE booking_status = 'CANCELLED')
                 / count(*) FILTER (WHERE booking_status IN ('BOOKING', 'OPTION', 'CANCELLED')) END AS cancelled_share
FROM current WHERE arrival_date IS NOT NULL
GROUP BY ALL
