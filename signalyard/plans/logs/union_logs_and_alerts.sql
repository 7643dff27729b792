SELECT ts_ns::VARCHAR AS ts_ns, labels, line FROM ${labelled_logs}
UNION ALL
SELECT ts_ns, 'env=local,level=' || level || ',pipeline=flink-alert-forwarder', line FROM ${parsed_alerts}
