-- Every log record with its fields as sent, its stored values and the reason for refusing it.
WITH members AS (
    SELECT *, list_reverse(json_keys(doc)) AS names,
           list_reverse(json_extract_string(doc, '$.*')) AS texts
    FROM (SELECT *, CASE WHEN well_formed THEN body END AS doc FROM log_records)
), sent AS (
    SELECT *, texts[list_position(names, 'event_id')] AS sent_id,
           texts[list_position(names, 'event_type')] AS sent_type,
           texts[list_position(names, 'timestamp')] AS sent_time,
           texts[list_position(names, 'slot_id')] AS sent_slot,
           texts[list_position(names, 'lot_id')] AS sent_lot
    FROM members
), converted AS (
    SELECT *,
           CASE WHEN regexp_full_match(
               sent_id, '(?i)([0-9a-f]{4}-?){7}[0-9a-f]{4}|\{([0-9a-f]{4}-?){7}[0-9a-f]{4}\}'
           ) THEN try_cast(translate(sent_id, '{}-', '') AS UUID)::VARCHAR END AS event_id,
           CASE WHEN regexp_full_match(
               sent_time,
               '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?'
           ) THEN make_timestamp(epoch_us(CASE
               WHEN regexp_matches(sent_time[11:], '[Z+-]')
               THEN timezone('UTC', try_cast(sent_time AS TIMESTAMPTZ))
               ELSE try_cast(sent_time AS TIMESTAMP)
           END)) END AS event_time
    FROM sent
)
SELECT log_partition, log_offset, log_time, payload, sent_id, sent_type, sent_time, sent_slot,
       sent_lot, event_id, left(sent_slot, 50) AS slot_id, left(sent_lot, 50) AS lot_id,
       left(sent_type, 10) AS event_type, event_time,
       CASE
           WHEN NOT well_formed THEN 'malformed_json'
           WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
           WHEN NOT names @> ['event_id', 'event_type', 'timestamp', 'slot_id', 'lot_id']
               THEN 'missing_key'
           WHEN sent_id IS NOT NULL AND event_id IS NULL THEN 'bad_uuid'
           WHEN sent_time IS NOT NULL AND event_time IS NULL THEN 'bad_timestamp'
           WHEN length(rtrim(sent_slot, ' ')) > 50 OR length(rtrim(sent_lot, ' ')) > 50
               OR length(rtrim(sent_type, ' ')) > 10 THEN 'too_long'
           WHEN (sent_id || sent_type || sent_time || sent_slot || sent_lot) IS NULL
               THEN 'null_value'
       END AS reason
FROM converted
