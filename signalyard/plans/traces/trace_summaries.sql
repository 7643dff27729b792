WITH roots AS (
    SELECT trace_id, count(*) FILTER (is_orphan) AS orphans,
           first(service_name ORDER BY start_ns, span_id) FILTER (NOT is_orphan) AS root_service,
           first(name ORDER BY start_ns, span_id) FILTER (NOT is_orphan) AS root_name
    FROM ${root_spans} GROUP BY ALL
)
SELECT trace_id, root_service, root_name, trace_start AS start_ns, trace_end - trace_start AS duration_ns,
       span_count, error_count, service_count, coalesce(orphans, 0) AS orphan_count
FROM ${stored_traces} LEFT JOIN roots USING (trace_id)
