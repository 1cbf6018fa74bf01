SELECT accommodation_code, split_part(accommodation_code, '-', 1) AS country, count(*) AS weeks_listed,
       count(*) FILTER (WHERE a IS NULL) AS weeks_null, avg(a) AS mean_availability
FROM (SELECT accommodation_code, year, week, max(availability) AS a FROM availability GROUP BY ALL)
GROUP BY 1
