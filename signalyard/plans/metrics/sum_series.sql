SELECT space, eval_ts, count(*) AS series, sum(value) AS value
FROM ${series_readings}
WHERE metric = 'otel_v8js_memory_heap_used_bytes'
GROUP BY ALL
