-- The lenient reading of every log record. For a payload that is not well-formed, bad bytes are
-- replaced, the text is cut where its first object closes, and single quotes become double ones.
WITH replaced AS (
    SELECT *, coalesce(body, decode(unhex(array_to_string(list_transform(
        regexp_extract_all(
            CASE WHEN body IS NULL THEN hex(payload) END,
            '[CD].[89AB].|E.(?:[89AB].){1,2}|F[0-4](?:[89AB].){1,3}|..'
        ),
        lambda code: CASE WHEN try(decode(unhex(code))) IS NULL THEN 'EFBFBD' ELSE code END
    ), '')))) AS readable
    FROM log_records
), split AS (
    SELECT *, regexp_extract_all(
        CASE WHEN NOT well_formed THEN readable END,
        '"(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*''|[^"''{}]+|.'
    ) AS tokens
    FROM replaced
), closed AS (
    SELECT *, list_filter(range(1, len(tokens) + 1), lambda n: tokens[n] = '}' AND list_sum(
        list_transform(tokens[:n], lambda token: (token = '{')::INT - (token = '}')::INT)
    ) = 0)[1] AS object_end
    FROM split
), requoted AS (
    SELECT *, CASE WHEN well_formed THEN body ELSE array_to_string(list_transform(
        tokens[:object_end],
        lambda token: CASE WHEN token[1] = '''' THEN
            '"' || replace(replace(replace(token[2:-2], '\''', ''''), '\"', '"'), '"', '\"') || '"'
        ELSE token END
    ), '') END AS leading_value
    FROM closed
), members AS (
    SELECT *, list_reverse(json_keys(doc)) AS names,
           list_reverse(json_extract_string(doc, '$.*')) AS texts
    FROM (SELECT *, CASE WHEN json_valid(leading_value) THEN leading_value END AS doc FROM requoted)
)
SELECT log_partition, log_offset, log_time,
       texts[list_position(names, 'event_id')] AS event_id,
       texts[list_position(names, 'event_type')] AS event_type,
       texts[list_position(names, 'slot_id')] AS slot_id,
       texts[list_position(names, 'lot_id')] AS lot_id,
       texts[list_position(names, 'timestamp')] AS time_text,
       CASE WHEN regexp_full_match(
           time_text,
           '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)?'
       ) THEN CASE
           WHEN regexp_matches(time_text[11:], '[Z+-]')
           THEN timezone('UTC', try_cast(time_text AS TIMESTAMPTZ))
           ELSE try_cast(time_text AS TIMESTAMP)
       END END AS event_timestamp,
       coalesce(event_type = 'ENTRY', false) AS occupied
FROM members
