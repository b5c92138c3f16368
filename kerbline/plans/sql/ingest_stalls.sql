WITH stalls AS (
    SELECT lag(created_at) OVER (ORDER BY created_at) AS stall_start, created_at AS stall_end
    FROM stored_events
    WHERE created_at IS NOT NULL
    QUALIFY stall_end > stall_start + INTERVAL 30 MINUTE
)
SELECT stall_start, stall_end, epoch_us(stall_end) - epoch_us(stall_start) AS stall_us,
       count(event_id) AS backlog_events, count(DISTINCT lot_id) AS backlog_lots
FROM stalls
LEFT JOIN stored_events
    ON event_time > stall_start AND event_time < stall_end AND created_at >= stall_end
GROUP BY ALL
