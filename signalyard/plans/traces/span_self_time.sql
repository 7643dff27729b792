-- Each child opens and closes a cover over its parent; time is covered while any is open.
WITH stored AS ${stored_spans},
children AS (
    SELECT parent.trace_id, parent.span_id,
           greatest(child.start_ns, parent.start_ns) AS opens, least(child.end_ns, parent.end_ns) AS closes
    FROM stored parent
    JOIN stored child ON child.trace_id = parent.trace_id AND child.parent_span_id = parent.span_id
    WHERE child.span_id <> parent.span_id
), stretches AS (
    SELECT trace_id, span_id, sum(change) OVER timeline AS open, lead(ns) OVER timeline - ns AS length
    FROM (SELECT *, unnest([opens, closes]) AS ns, unnest([1, -1]) AS change FROM children WHERE opens < closes)
    WINDOW timeline AS (PARTITION BY trace_id, span_id ORDER BY ns)
)
SELECT trace_id, span_id, service_name, name, coalesce(children, 0) AS children,
       greatest(duration_ns, 0) AS duration_ns,
       (greatest(duration_ns, 0) - coalesce(covered, 0))::BIGINT AS self_ns
FROM stored
LEFT JOIN (SELECT trace_id, span_id, count(*) AS children FROM children GROUP BY ALL) USING (trace_id, span_id)
LEFT JOIN (SELECT trace_id, span_id, sum(length) AS covered FROM stretches WHERE open > 0 GROUP BY ALL)
    USING (trace_id, span_id)
