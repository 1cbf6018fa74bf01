-- uses: points, boxes, candidates, nearest
SELECT * FROM nearest
