WITH marked AS (
    SELECT *, log_time > lag(log_time) OVER (PARTITION BY lot_id ORDER BY log_time)
               + INTERVAL 30 MINUTE AS begins
    FROM status_rows
    WHERE lot_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY lot_id ORDER BY log_time) AS spell
    FROM marked
)
SELECT lot_id, min(log_time) AS first_seen, max(log_time) AS last_seen, count(*) AS records,
       count(*) FILTER (log_time > event_timestamp + INTERVAL 10 MINUTE) AS delayed_records
FROM numbered
GROUP BY lot_id, spell
