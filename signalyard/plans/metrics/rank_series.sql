SELECT eval_ts, service_name, labels, value,
       (row_number() OVER (PARTITION BY eval_ts
                           ORDER BY isnan(value), value DESC, service_name NULLS FIRST, labels))::INT AS rank
FROM ${series_readings}
WHERE metric = 'otel_nodejs_eventloop_delay_p99_seconds'
