WITH signals AS (
    SELECT 'log' AS source, service_name, ts_ns AS ns, severity_number >= 17 AS is_bad, NULL AS delay FROM log_records
    UNION ALL
    SELECT 'request', service_name, start_ns, failed, NULL FROM ${stored_spans} WHERE kind = 2
    UNION ALL
    SELECT 'delay', service_name, epoch_us(ts) * 1000, NULL, value FROM metric_samples
    WHERE metric = 'otel_nodejs_eventloop_delay_p99_seconds' AND isfinite(value)
)
SELECT service_name, make_timestamp(ns // 60000000000 * 60000000) AS minute_start,
       count(*) FILTER (source = 'log') AS log_count, count(*) FILTER (source = 'log' AND is_bad) AS error_logs,
       count(*) FILTER (source = 'request') AS requests,
       count(*) FILTER (source = 'request' AND is_bad) AS failed_requests,
       max(delay) * 1000 AS max_loop_delay_ms
FROM signals
GROUP BY ALL
