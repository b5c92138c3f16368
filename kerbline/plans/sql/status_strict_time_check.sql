SELECT log_partition, log_offset, event_id, time_text,
       log_offset = min(log_offset) OVER (PARTITION BY log_partition) AS stops_first
FROM status_rows
WHERE time_text IS NOT NULL AND event_timestamp IS NULL
