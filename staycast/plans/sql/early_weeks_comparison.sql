-- uses: current, confirmed, nights
SELECT accommodation_code, p.predicted_weeks_1_10, a.actual_jan_feb
FROM (SELECT accommodation_code, sum(predicted) AS predicted_weeks_1_10 FROM forecasts
      WHERE target = 'revenue' AND year = 2019 AND week <= 10 GROUP BY 1) p
FULL JOIN (SELECT accommodation_code, sum(revenue) AS actual_jan_feb FROM nights
           WHERE year(date) = 2019 AND month(date) <= 2 GROUP BY 1) a USING (accommodation_code)
