SELECT ts_ns, service_name, severity_number, body AS line FROM log_records WHERE contains(body, 'ERROR')
