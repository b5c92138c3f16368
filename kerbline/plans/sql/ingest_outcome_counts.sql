SELECT log_time::DATE AS log_date, log_partition, count(*) AS records,
       count(*) FILTER (outcome = 'rejected') AS rejected,
       count(*) FILTER (outcome = 'stored') AS already_stored,
       count(*) FILTER (outcome = 'duplicate') AS duplicate,
       count(*) FILTER (outcome = 'inserted') AS inserted
FROM (
    SELECT *, CASE
        WHEN reason IS NOT NULL THEN 'rejected'
        WHEN event_id IN (SELECT event_id FROM slot_events) THEN 'stored'
        WHEN rank() OVER (PARTITION BY event_id, reason ORDER BY log_partition, log_offset) > 1
            THEN 'duplicate'
        ELSE 'inserted'
    END AS outcome
    FROM checked_records
)
GROUP BY ALL
