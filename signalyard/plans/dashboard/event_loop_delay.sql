SELECT *, CASE WHEN isnan(value) THEN NULL WHEN round(value, 6) >= 50 THEN 'red'
               WHEN round(value, 6) >= 10 THEN 'yellow' ELSE 'green' END AS status
FROM (SELECT service_name, labels, split_part(metric, '_', -2) AS legend, eval_ts, value * 1000 AS value
      FROM ${series_readings}
      WHERE metric IN ('otel_nodejs_eventloop_delay_p50_seconds', 'otel_nodejs_eventloop_delay_p99_seconds'))
