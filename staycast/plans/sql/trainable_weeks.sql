-- uses: current, confirmed, nights, caldays, facts, avail, panel, rules, clean, trainable
SELECT * FROM trainable
