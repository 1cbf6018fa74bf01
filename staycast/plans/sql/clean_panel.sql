-- uses: current, confirmed, nights, caldays, facts, avail, panel, rules, clean
SELECT * FROM clean
