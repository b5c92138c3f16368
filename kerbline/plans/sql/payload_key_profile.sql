WITH members AS (
    SELECT log_partition, log_offset, log_time, unnest(json_keys(doc)) AS json_key,
           unnest(json_type(doc, '$.*')) AS kind, generate_subscripts(json_keys(doc), 1) AS nth
    FROM (SELECT *, CASE WHEN well_formed THEN body END AS doc FROM log_records)
), winners AS (
    SELECT DISTINCT ON (log_partition, log_offset, json_key) * FROM members ORDER BY nth DESC
)
SELECT json_key,
       CASE
           WHEN kind = 'VARCHAR' THEN 'string'
           WHEN kind IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(kind)
           ELSE 'number'
       END AS value_kind,
       count(*) AS records, min(log_time) AS first_seen, max(log_time) AS last_seen,
       json_key IN ('event_id', 'event_type', 'timestamp', 'slot_id', 'lot_id') AS declared
FROM winners
GROUP BY ALL
