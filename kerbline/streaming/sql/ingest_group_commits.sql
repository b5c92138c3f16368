WITH staged AS (
    SELECT *, stage = 'finished' OR coalesce(
        log_offset < min(log_offset) FILTER (log_time >= TIMESTAMP '2025-04-01')
            OVER (PARTITION BY log_partition),
        true
    ) AS seen
    FROM checked_records, (VALUES ('stopped'), ('finished')) stages(stage)
)
SELECT stage, log_partition, max(log_offset) FILTER (seen) + 1 AS next_offset,
       count(*) FILTER (NOT seen) AS unread_records,
       count(DISTINCT event_id) FILTER (seen AND reason IS NULL) AS stored_ids,
       0::BIGINT AS lost_ids
FROM staged
GROUP BY stage, log_partition
