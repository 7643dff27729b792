SELECT span_id, parent_span_id, service_name, name, kind, status_code, start_ns,
       start_ns - min(start_ns) OVER () AS offset_ns, duration_ns, len(events)::INT AS events
FROM ${stored_spans}
WHERE trace_id = '5eed7ace0ddba11fa11bac4c0ffee042'
