WITH stored AS ${stored_spans}, calls AS (
    SELECT DISTINCT child.trace_id, parent.service_name || ' -> ' || child.service_name AS call
    FROM stored child JOIN stored parent ON parent.trace_id = child.trace_id AND parent.span_id = child.parent_span_id
    WHERE parent.service_name <> child.service_name
), journeys AS (
    SELECT trace_id, string_agg(call, ',' ORDER BY call) AS way FROM calls GROUP BY ALL
)
SELECT root_service, root_name, coalesce(way, '') AS journey, count(*) AS traces,
       count(*) FILTER (error_count > 0) AS failed,
       count(*) / sum(count(*)) OVER (PARTITION BY root_service, root_name) AS share,
       avg(greatest(duration_ns, 0) / 1e6) AS avg_ms,
       first(trace_id ORDER BY duration_ns DESC, trace_id) AS slowest_trace_id
FROM ${trace_summaries} LEFT JOIN journeys USING (trace_id)
GROUP BY root_service, root_name, journey
