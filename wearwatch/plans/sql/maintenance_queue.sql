-- uses: queue
SELECT * FROM queue
