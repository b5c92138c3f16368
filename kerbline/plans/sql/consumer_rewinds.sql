WITH rewinds AS (
    SELECT group_id, log_partition, committed_at,
           lag(next_offset) OVER (PARTITION BY group_id, log_partition ORDER BY committed_at)
               AS from_offset,
           next_offset AS to_offset
    FROM distinct_commits
    QUALIFY to_offset < from_offset
)
SELECT r.*, (
    SELECT count(*) FROM event_log l
    WHERE l.log_partition = r.log_partition
      AND l.log_offset >= r.to_offset AND l.log_offset < r.from_offset
) AS reread_records
FROM rewinds r
