SELECT name, service_name, ts_ns, value, trace_id, span_id, span_name,
       coalesce(span_count, 0) AS span_count, coalesce(error_count, 0) AS error_count
FROM ${distinct_exemplars}
LEFT JOIN (SELECT trace_id, span_id, name AS span_name FROM ${stored_spans}) USING (trace_id, span_id)
LEFT JOIN ${stored_traces} USING (trace_id)
