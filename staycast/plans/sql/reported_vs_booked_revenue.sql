-- uses: current, confirmed, nights
SELECT a.accommodation_code, coalesce(b.b, 0.0) AS booked_2019, a.total2019,
       coalesce(b.b, 0.0) - a.total2019 AS difference,
       CASE WHEN a.total2019 <> 0 THEN coalesce(b.b, 0.0) / a.total2019 END AS ratio
FROM accommodations a
LEFT JOIN (SELECT accommodation_code, sum(revenue) AS b FROM nights WHERE year(date) = 2019 GROUP BY 1) b
  USING (accommodation_code)
