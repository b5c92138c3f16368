SELECT v.event_id, count(*) AS copies, count(DISTINCT sent_id) AS spellings,
       count(DISTINCT (v.slot_id, v.lot_id, v.event_type, v.event_time)) AS versions,
       count(*) FILTER (
           v.slot_id <> f.slot_id OR v.lot_id <> f.lot_id OR v.event_type <> f.event_type
           OR v.event_time <> f.event_time
       ) AS conflicting,
       f.log_partition AS first_partition, f.log_offset AS first_offset,
       min(log_time) AS first_seen, max(log_time) AS last_seen
FROM valid_records v
JOIN first_records f USING (event_id)
GROUP BY ALL
HAVING count(*) > 1
