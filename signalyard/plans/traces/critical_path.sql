WITH RECURSIVE stored AS ${stored_spans},
last_children AS (
    SELECT trace_id, parent_span_id AS span_id, first(span_id ORDER BY end_ns DESC, span_id) AS last_child
    FROM stored GROUP BY trace_id, parent_span_id
), walk AS (
    SELECT trace_id, span_id AS root_span_id, 0 AS step, span_id FROM ${root_spans}
    UNION ALL
    SELECT trace_id, root_span_id, step + 1, last_child FROM walk JOIN last_children USING (trace_id, span_id)
)
SELECT trace_id, root_span_id, step, span_id, service_name, name, duration_ns, last_child IS NULL AS is_last
FROM walk JOIN stored USING (trace_id, span_id) LEFT JOIN last_children USING (trace_id, span_id)
