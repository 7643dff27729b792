WITH panels AS (
    SELECT 1 AS panel, 'req/s' AS legend, * FROM ${requests_per_second}
    UNION ALL BY NAME SELECT 2 AS panel, 'error %' AS legend, * FROM ${error_rate_percent}
    UNION ALL BY NAME SELECT 3 AS panel, 'p95' AS legend, * FROM ${latency_p95}
    UNION ALL BY NAME SELECT 4 AS panel, 'p99 ms' AS legend, * FROM ${event_loop_p99}
    UNION ALL BY NAME SELECT 5 AS panel, * FROM ${throughput_by_status}
    UNION ALL BY NAME SELECT 6 AS panel, '5xx errors/s' AS legend, * FROM ${server_errors_per_second}
    UNION ALL BY NAME SELECT 7 AS panel, * FROM ${latency_percentiles}
    UNION ALL BY NAME SELECT 8 AS panel, * FROM ${event_loop_delay}
    UNION ALL BY NAME SELECT 9 AS panel, * FROM ${heap_used_vs_limit}
)
SELECT panel, service_name, coalesce(labels, '') AS labels, legend, eval_ts, value, status
FROM panels
WHERE (SELECT max(epoch_us(ts)) // 15000000 * 15000000 FROM metric_samples) - epoch_us(eval_ts) BETWEEN 0 AND 1800000000
  AND (panel > 4 OR NOT isnan(value))
QUALIFY panel > 4 OR eval_ts = max(eval_ts) OVER (PARTITION BY panel, service_name, labels)
