-- The log with each payload as text, and whether that is exactly one standard JSON value.
-- DuckDB also accepts trailing commas, NaN and Infinity, so these are looked for outside strings.
SELECT log_partition, log_offset, make_timestamp(epoch_us(log_time)) AS log_time, payload, body,
       coalesce(json_valid(body) AND NOT regexp_matches(
           regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
       ), false) AS well_formed
FROM (SELECT *, try(decode(payload)) AS body FROM event_log)
