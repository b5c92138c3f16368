SELECT log_partition, log_offset, log_time, payload, reason
FROM checked_records
WHERE reason IS NOT NULL
