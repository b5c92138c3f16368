SELECT s.lot_id, reason, count(*) AS records, count(*) FILTER (occupied) AS shown_occupied,
       count(DISTINCT s.slot_id) AS slots, max(s.log_time) AS last_seen
FROM status_rows s
JOIN checked_records USING (log_partition, log_offset)
WHERE reason IS NOT NULL AND s.lot_id IS NOT NULL AND s.slot_id IS NOT NULL
GROUP BY ALL
