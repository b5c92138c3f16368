SELECT lot_id, records, early_records, lags[1] AS min_us,
       lags[ceil(0.5 * records)::BIGINT] AS p50_us, lags[ceil(0.95 * records)::BIGINT] AS p95_us,
       lags[ceil(0.99 * records)::BIGINT] AS p99_us, lags[-1] AS max_us
FROM (
    SELECT lot_id, count(*) AS records, count(*) FILTER (log_time < event_time) AS early_records,
           list_sort(list(epoch_us(log_time) - epoch_us(event_time))) AS lags
    FROM valid_records
    GROUP BY lot_id
)
