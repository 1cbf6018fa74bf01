-- uses: current, confirmed, nights, blocked
SELECT accommodation_code, CAST(date_trunc('month', date) AS DATE) AS month,
       CAST(sum(b) AS BIGINT) AS blocked_days, CAST(sum(n) AS BIGINT) AS sold_days,
       count(*) FILTER (WHERE b = 1 AND n = 1) AS blocked_and_sold_days,
       day(last_day(CAST(date_trunc('month', date) AS DATE))) AS days_in_month
FROM (
  SELECT accommodation_code, date, max(b) AS b, max(n) AS n FROM (
    SELECT accommodation_code, date, 1 AS b, 0 AS n FROM blocked
    UNION ALL SELECT accommodation_code, date, 0, 1 FROM nights
  ) GROUP BY ALL
) GROUP BY ALL
