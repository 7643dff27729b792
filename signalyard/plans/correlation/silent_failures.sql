SELECT trace_id, first(service_name ORDER BY end_ns, span_id) AS service_name,
       first(name ORDER BY end_ns, span_id) AS name, count(*) AS failed_spans,
       (SELECT count(*) FROM log_records logs WHERE logs.trace_id = stored.trace_id) AS other_logs
FROM ${stored_spans} stored
WHERE failed AND NOT EXISTS (FROM log_records logs WHERE logs.trace_id = stored.trace_id AND severity_number >= 17)
GROUP BY trace_id
