SELECT trace_id, span_id, parent_span_id, service_name, scope_name, name, start_ns, end_ns
FROM spans
WHERE coalesce(scope_name, '') NOT IN ('@opentelemetry/instrumentation-fs', '@opentelemetry/instrumentation-dns')
