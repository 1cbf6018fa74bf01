-- uses: blocked, caldays
SELECT s.accommodation_code, CAST(date_trunc('month', s.date) AS DATE) AS month, count(*) AS on_sale_days, count(b.date) AS blocked_days,
       count(b.date) / count(*) AS blocked_share
FROM (SELECT DISTINCT a.accommodation_code, c.date FROM availability a JOIN caldays c USING (year, week) WHERE a.availability > 0) s
LEFT JOIN (SELECT DISTINCT accommodation_code, date FROM blocked) b ON b.accommodation_code = s.accommodation_code AND b.date = s.date
GROUP BY ALL
