SELECT 'console' AS sink, ((epoch_us(window_start) + 10000000) * 1000)::VARCHAR AS ts_ns, line
FROM ${metric_batch_counts}
UNION ALL
SELECT unnest(['alert_topic', 'log_store']), (ts * 1000000000)::VARCHAR, message FROM ${error_alerts}
UNION ALL
SELECT 'log_store', ts_ns, line FROM ${parsed_alerts}
