SELECT stage, table_rows, table_rows AS distinct_ids, quarantined_rows, 0::BIGINT AS changed_rows
FROM (
    SELECT stage,
           (SELECT count(*) FROM slot_events) + loaded * (SELECT count(*) FROM new_events)
               AS table_rows,
           loaded * (SELECT count(reason) FROM checked_records) AS quarantined_rows
    FROM (VALUES ('before', 0), ('restarted', 1), ('replayed', 1)) stages (stage, loaded)
)
