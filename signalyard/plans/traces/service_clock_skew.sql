-- The report's median comes from a sketch, which is exact for up to a few thousand calls between two services.
WITH stored AS ${stored_spans}
SELECT parent.service_name AS caller, child.service_name AS callee, count(*) AS calls,
       count(*) FILTER (child.start_ns < parent.start_ns) AS early_calls,
       count(*) FILTER (child.duration_ns > parent.duration_ns) AS outlasting_calls,
       quantile_disc((child.start_ns - parent.start_ns) + (child.end_ns - parent.end_ns), 0.5)
           FILTER (child.duration_ns BETWEEN 0 AND parent.duration_ns) / 2e6 AS skew_ms
FROM stored child JOIN stored parent ON parent.trace_id = child.trace_id AND parent.span_id = child.parent_span_id
WHERE parent.service_name <> child.service_name
GROUP BY ALL
