SELECT service_name, name,
       (row_number() OVER (PARTITION BY service_name, name ORDER BY duration_ns DESC, trace_id, span_id))::INT AS rank,
       trace_id, span_id, duration_ns, status_code
FROM ${stored_spans}
WHERE kind = 2
QUALIFY rank <= 10
