WITH RECURSIVE failures AS (FROM ${stored_spans} WHERE failed),
walk AS (
    SELECT child.trace_id, child.span_id, child.span_id AS top_span_id, child.service_name AS top_service, 0 AS hops
    FROM failures child
    ANTI JOIN failures parent ON parent.trace_id = child.trace_id AND parent.span_id = child.parent_span_id
    UNION ALL
    SELECT child.trace_id, child.span_id, top_span_id, top_service, hops + 1
    FROM walk JOIN failures child ON child.trace_id = walk.trace_id AND child.parent_span_id = walk.span_id
), origins AS (
    SELECT parent.* FROM failures parent
    ANTI JOIN failures child ON parent.trace_id = child.trace_id AND parent.span_id = child.parent_span_id
)
SELECT trace_id, span_id, service_name, name, top_span_id, top_service, hops
FROM origins LEFT JOIN walk USING (trace_id, span_id)
