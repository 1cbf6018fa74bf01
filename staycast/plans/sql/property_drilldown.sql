-- uses: current, confirmed, nights, caldays, facts, avail, panel
SELECT accommodation_code, year, week, availability, revenue, occupancy,
       availability > 0 AND revenue = 0 AS idle_week
FROM panel WHERE accommodation_code = 'DE-0000001-01'
