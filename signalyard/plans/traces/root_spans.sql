-- The spans without a stored parent.
WITH stored AS ${stored_spans}
SELECT child.*, coalesce(child.parent_span_id, '') <> '' AS is_orphan
FROM stored child
ANTI JOIN stored parent ON parent.trace_id = child.trace_id AND parent.span_id = child.parent_span_id
