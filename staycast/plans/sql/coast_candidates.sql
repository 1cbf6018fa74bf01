-- uses: points, boxes, candidates
SELECT * FROM candidates
