-- uses: current, confirmed, nights, caldays, facts
SELECT * FROM facts
