WITH first_arrivals AS (
    SELECT DISTINCT ON (event_id) *,
           row_number() OVER (ORDER BY log_time, log_partition, log_offset) AS arrived
    FROM valid_records
    ORDER BY arrived
), pairs AS (
    SELECT lot_id, log_partition <> lag(log_partition) OVER slot AS is_split,
           arrived < lag(arrived) OVER slot AS is_inverted,
           (event_type = 'ENTRY') <> lag(event_type = 'ENTRY') OVER slot AS changes_state
    FROM first_arrivals
    WINDOW slot AS (PARTITION BY lot_id, slot_id ORDER BY event_time, event_id)
)
SELECT lot_id, count(*) AS pairs, count(*) FILTER (is_split) AS split,
       count(*) FILTER (is_inverted) AS inverted,
       count(*) FILTER (is_inverted AND changes_state) AS misleading
FROM pairs
WHERE is_split IS NOT NULL
GROUP BY lot_id
