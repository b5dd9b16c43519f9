-- uses: fleet=replayed_fleet, ranked_fleet
SELECT mid, queue_rank, rul, status, status_label, seq_id, messages FROM ranked_fleet
