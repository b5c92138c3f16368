WITH timed AS (
    SELECT lot_id, epoch_us(max(event_time) OVER (PARTITION BY log_partition ORDER BY log_offset))
               - epoch_us(event_time) AS lateness
    FROM valid_records
), allowances AS (
    SELECT unnest([0, 10, 60, 600, 3600, 21600, 86400, 604800])::BIGINT AS allowance_seconds
)
SELECT allowance_seconds, count(lateness) AS late_records, count(DISTINCT lot_id) AS late_lots,
       count(lateness) / (SELECT nullif(count(*), 0) FROM timed) AS late_share
FROM allowances
LEFT JOIN timed ON lateness > allowance_seconds * 1000000
GROUP BY allowance_seconds
