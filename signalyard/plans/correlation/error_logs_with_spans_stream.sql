SELECT ts_ns, logs.service_name, body, logs.trace_id, logs.span_id, name AS span_name, status_code,
       end_ns - start_ns AS duration_ns
FROM log_records logs
LEFT JOIN spans ON spans.trace_id = logs.trace_id AND spans.span_id = logs.span_id
               AND abs(epoch_us(spans.arrival_ts) - epoch_us(logs.arrival_ts)) <= 60000000
WHERE severity_number >= 17
