caldays AS (
  SELECT year, week, week_start, CAST(week_start + 7 AS DATE) AS week_end,
         CAST(week_start + CAST(i AS INTEGER) AS DATE) AS date
  FROM (SELECT DISTINCT year, week, week_start FROM week_calendar), range(0, 7) t(i)
)
