-- uses: current, confirmed, nights, caldays, facts, avail, panel
SELECT accommodation_code, country, year, booked_nights, revenue,
       CASE WHEN booked_nights <> 0 THEN revenue / booked_nights END AS realised_rate, price,
       CASE WHEN booked_nights <> 0 AND price <> 0 THEN revenue / booked_nights / price END AS price_ratio
FROM (SELECT accommodation_code, country, year, sum(days_booked) AS booked_nights, sum(revenue) AS revenue,
             max(price) AS price FROM panel GROUP BY ALL)
