SELECT log_partition, log_offset, log_time, log_time::DATE AS log_date, body AS json_string,
       octet_length(payload) AS payload_bytes
FROM log_records
