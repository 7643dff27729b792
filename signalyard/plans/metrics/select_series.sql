SELECT service_name, labels, make_timestamp(us) AS ts, value
FROM ${series_samples}
WHERE metric = 'otel_http_client_duration_milliseconds_count'
  AND tags['job'] = 'otel-collector' AND tags['http_status_code'] LIKE '5__'
