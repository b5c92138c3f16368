WITH converted AS (
    SELECT *,
           CASE WHEN regexp_full_match(
               event_id, '(?i)([0-9a-f]{4}-?){7}[0-9a-f]{4}|\{([0-9a-f]{4}-?){7}[0-9a-f]{4}\}'
           ) THEN try_cast(translate(event_id, '{}-', '') AS UUID)::VARCHAR END AS id,
           CASE WHEN regexp_full_match(
               event_time,
               '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?'
           ) THEN CASE
               WHEN regexp_matches(event_time[11:], '[Z+-]')
               THEN timezone('UTC', try_cast(event_time AS TIMESTAMPTZ))
               ELSE try_cast(event_time AS TIMESTAMP)
           END END AS instant
    FROM manual_rows
), checked AS (
    SELECT *, CASE
        WHEN event_id IS NOT NULL AND id IS NULL THEN 'bad_uuid'
        WHEN event_time IS NOT NULL AND instant IS NULL THEN 'bad_timestamp'
        WHEN length(rtrim(slot_id, ' ')) > 50 OR length(rtrim(lot_id, ' ')) > 50
            OR length(rtrim(event_type, ' ')) > 10 THEN 'too_long'
        WHEN (event_id || slot_id || lot_id || event_type || event_time) IS NULL THEN 'null_value'
        WHEN id IN (SELECT event_id FROM slot_events) THEN 'already_stored'
    END AS refusal
    FROM converted
), judged AS (
    SELECT *, coalesce(refusal, CASE
        WHEN row_no = min(row_no) OVER (PARTITION BY id, refusal) THEN 'inserted' ELSE 'duplicate'
    END) AS outcome
    FROM checked
)
SELECT a.row_no, a.outcome, b.id AS event_id, left(b.slot_id, 50) AS slot_id,
       left(b.lot_id, 50) AS lot_id, left(b.event_type, 10) AS event_type, b.instant AS event_time,
       CASE WHEN a.outcome = 'inserted' THEN a.created_at IS NULL END AS defaulted
FROM judged a
LEFT JOIN judged b ON a.row_no = b.row_no AND b.outcome = 'inserted'
