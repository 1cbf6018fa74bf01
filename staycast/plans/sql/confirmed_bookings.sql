-- uses: current, confirmed
SELECT * FROM confirmed
