SELECT service_name, if(metric LIKE '%used%', 'Heap Used', 'Heap Limit') AS legend, eval_ts, sum(value) AS value
FROM ${series_readings}
WHERE metric IN ('otel_v8js_memory_heap_used_bytes', 'otel_v8js_memory_heap_limit_bytes')
GROUP BY ALL
