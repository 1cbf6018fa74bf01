-- uses: current, confirmed, nights, caldays, facts, avail, panel
SELECT * FROM panel
