SELECT event_id, event_type, slot_id, lot_id, time_text AS "timestamp", log_offset AS "offset",
       log_partition AS "partition", log_time AS kafka_timestamp, event_timestamp, occupied
FROM status_rows
