-- The size and extent of each trace.
SELECT trace_id, count(*) AS span_count, count(*) FILTER (failed) AS error_count,
       count(DISTINCT service_name) AS service_count, min(start_ns) AS trace_start, max(end_ns) AS trace_end
FROM ${stored_spans}
GROUP BY ALL
