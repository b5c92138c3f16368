WITH accepted AS (
    SELECT * FROM located_rows
    QUALIFY coalesce(event_timestamp > max(event_timestamp) OVER (
        PARTITION BY lot_id, slot_id ORDER BY log_time, log_partition, log_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
), changes AS (
    SELECT * FROM accepted
    QUALIFY occupied <> lag(occupied, 1, false) OVER (
        PARTITION BY lot_id, slot_id ORDER BY event_timestamp
    )
)
SELECT lot_id, slot_id, lag(event_timestamp) OVER slot AS started_at, event_timestamp AS ended_at,
       epoch_us(ended_at) - epoch_us(started_at) AS duration_us, event_type AS end_type
FROM changes
WINDOW slot AS (PARTITION BY lot_id, slot_id ORDER BY event_timestamp)
QUALIFY NOT occupied
