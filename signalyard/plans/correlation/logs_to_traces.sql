SELECT ts_ns, service_name, severity_number, trace_id, span_count IS NOT NULL AS found,
       coalesce(span_count, 0) AS span_count, coalesce(error_count, 0) AS error_count,
       trace_end - trace_start AS duration_ns
FROM ${linked_logs} LEFT JOIN ${stored_traces} USING (trace_id)
WHERE trace_id IS NOT NULL
