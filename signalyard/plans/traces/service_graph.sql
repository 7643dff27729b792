WITH stored AS ${stored_spans}
SELECT parent.service_name AS caller, child.service_name AS callee, count(*) AS calls,
       count(*) FILTER (child.failed) AS errors, count(DISTINCT child.trace_id) AS traces,
       avg(greatest(child.duration_ns, 0) / 1e6) AS avg_ms
FROM stored child JOIN stored parent ON parent.trace_id = child.trace_id AND parent.span_id = child.parent_span_id
WHERE parent.service_name <> child.service_name
GROUP BY ALL
