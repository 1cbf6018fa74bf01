-- uses: boxes
SELECT * FROM boxes
