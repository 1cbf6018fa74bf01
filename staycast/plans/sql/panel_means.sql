-- uses: current, confirmed, nights, caldays, facts, avail, panel
SELECT o.country, o.panel_rows, o.mean_occupancy, o.mean_availability, w.mean_weekly_occupancy
FROM (SELECT country, count(*) AS panel_rows, avg(occupancy) AS mean_occupancy, avg(availability) AS mean_availability
      FROM panel GROUP BY 1) o
JOIN (SELECT country, avg(m) AS mean_weekly_occupancy
      FROM (SELECT country, year, week, avg(occupancy) AS m FROM panel GROUP BY ALL) GROUP BY 1) w USING (country)
