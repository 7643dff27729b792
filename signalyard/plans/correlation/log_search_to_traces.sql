WITH matches AS (
    SELECT trace_id, count(*) AS matched_lines FROM ${linked_logs}
    WHERE environment = 'prod' AND contains(line, 'ERROR') GROUP BY ALL
)
SELECT trace_id, span_id, matched_lines, service_name, name, status_code, depth, offset_ns, duration_ns
FROM matches JOIN ${stored_spans} USING (trace_id) JOIN ${span_tree} USING (trace_id, span_id, duration_ns)
