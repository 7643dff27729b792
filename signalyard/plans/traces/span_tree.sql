WITH RECURSIVE stored AS ${stored_spans},
walk AS (
    SELECT trace_id, span_id, span_id AS root_span_id, 0 AS depth, span_id AS path, is_orphan FROM ${root_spans}
    UNION ALL
    SELECT child.trace_id, child.span_id, root_span_id, depth + 1, path || '/' || child.span_id, false
    FROM walk JOIN stored child ON child.trace_id = walk.trace_id AND child.parent_span_id = walk.span_id
)
SELECT trace_id, span_id, root_span_id, depth, path, coalesce(is_orphan, false) AS is_orphan,
       start_ns - min(start_ns) OVER (PARTITION BY trace_id) AS offset_ns, duration_ns
FROM stored LEFT JOIN walk USING (trace_id, span_id)
