-- uses: current, confirmed, nights
SELECT * FROM nights
