SELECT log_partition, lag(log_offset) OVER part + 1 AS first_missing,
       log_offset - 1 AS last_missing, log_offset - lag(log_offset) OVER part - 1 AS missing,
       lag(log_time) OVER part AS time_before, log_time AS time_after
FROM log_records
WINDOW part AS (PARTITION BY log_partition ORDER BY log_offset)
QUALIFY missing > 0
