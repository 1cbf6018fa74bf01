-- uses: caldays
SELECT year, week, week_start, week_end, date FROM caldays
