SELECT *, records / sum(records) OVER (PARTITION BY hour_start) AS record_share
FROM (
    SELECT date_trunc('hour', log_time) AS hour_start, log_partition, count(*) AS records,
           sum(coalesce(octet_length(payload), 0))::BIGINT AS total_bytes,
           max(coalesce(octet_length(payload), 0)) AS max_bytes
    FROM log_records
    GROUP BY ALL
)
