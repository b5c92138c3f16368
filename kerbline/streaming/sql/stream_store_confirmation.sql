SELECT log_partition, log_offset, v.event_id, created_at IS NOT NULL AS confirmed,
       epoch_us(created_at) - epoch_us(log_time) AS delay_us
FROM valid_records v
LEFT JOIN stored_events s
    ON s.event_id = v.event_id AND created_at BETWEEN log_time AND log_time + INTERVAL 10 MINUTE
