SELECT ts_ns, service_name, environment AS deployment_environment, severity_number, line, trace_id
FROM ${labelled_logs}
WHERE service_name = 'edge-gateway' AND severity_number >= 9
  AND ts_ns >= epoch_ns(TIMESTAMP '2024-01-13 14:40:00') AND ts_ns < epoch_ns(TIMESTAMP '2024-01-31 00:25:00')
