-- uses: queue
SELECT row_number() OVER (ORDER BY last_update DESC, queue_rank) AS sort_pos, * FROM queue QUALIFY sort_pos BETWEEN 26 AND 50
