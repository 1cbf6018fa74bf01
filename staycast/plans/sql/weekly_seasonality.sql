-- uses: current, confirmed, nights, caldays, facts, avail, panel
SELECT country, week, count(*) AS rows, sum(revenue) AS revenue_sum, avg(revenue) AS revenue_mean,
       avg(occupancy) AS occupancy_mean, avg(availability) AS availability_mean
FROM panel GROUP BY ALL
