SELECT (row_number() OVER (ORDER BY ts_ns DESC, line, service_name NULLS FIRST))::INT AS rank, ts_ns, service_name, line
FROM ${labelled_logs}
QUALIFY rank <= 1000
