-- The rate over one minute of every request counter.
SELECT service_name, eval_ts, code, code LIKE '5__' AS is_failure, value
FROM ${series_rates}
WHERE seconds = 60 AND metric = 'otel_http_client_duration_milliseconds_count'
