WITH ahead AS (
    SELECT log_partition, log_offset,
           min(log_time) OVER (PARTITION BY log_partition ORDER BY log_offset DESC) AS oldest
    FROM event_log
), timed AS (
    SELECT c.*, greatest(epoch_us(c.committed_at) - epoch_us(a.oldest), 0) AS behind
    FROM distinct_commits c
    ASOF LEFT JOIN ahead a ON a.log_partition = c.log_partition AND c.next_offset <= a.log_offset
)
SELECT group_id, log_partition, date_trunc('hour', committed_at) AS hour_start,
       count(*) AS commits, count(*) FILTER (behind = 0) AS caught_up,
       max(behind) AS most_behind_us, arg_max(behind, committed_at) AS last_behind_us
FROM timed
GROUP BY ALL
