WITH readings AS (FROM ${series_readings} WHERE metric LIKE 'otel_v8js_memory_heap_%')
SELECT used.service_name, used.labels, used.eval_ts,
       if(most.value = 0, used.value * 'inf'::DOUBLE, 100 * used.value / most.value) AS value
FROM readings used
JOIN readings most
  ON used.service_name IS NOT DISTINCT FROM most.service_name
 AND used.labels = most.labels AND used.eval_ts = most.eval_ts
WHERE used.metric = 'otel_v8js_memory_heap_used_bytes' AND most.metric = 'otel_v8js_memory_heap_limit_bytes'
