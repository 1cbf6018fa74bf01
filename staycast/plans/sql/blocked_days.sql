-- uses: blocked
SELECT * FROM blocked
