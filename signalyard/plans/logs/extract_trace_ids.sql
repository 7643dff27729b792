SELECT ts_ns, service_name, line, trace_id FROM ${linked_logs}
