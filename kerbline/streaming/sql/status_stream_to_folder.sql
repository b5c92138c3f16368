SELECT log_time::DATE AS log_date, log_partition, count(*) AS records,
       count(DISTINCT log_offset) AS distinct_offsets,
       count(*) FILTER (occupied) AS occupied_records,
       count(*) FILTER (event_timestamp IS NULL) AS timeless_records,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset
FROM status_rows
GROUP BY ALL
