-- uses: parsed
SELECT * FROM parsed
