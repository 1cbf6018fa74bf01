-- uses: points
SELECT * FROM points WHERE latitude BETWEEN 36.080757 AND 71.147963 AND longitude BETWEEN -10.584508 AND 31.264335
