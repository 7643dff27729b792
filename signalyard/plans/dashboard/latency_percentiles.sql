WITH buckets AS (
    SELECT {'service_name': service_name, 'eval_ts': eval_ts} AS histogram, le, sum(value) AS count
    FROM ${series_rates}
    WHERE seconds = 300 AND metric = 'otel_http_client_duration_milliseconds_bucket'
    GROUP BY ALL
)
SELECT histogram.service_name AS service_name,
       CASE q WHEN 0.5 THEN 'p50 (median)' WHEN 0.95 THEN 'p95' ELSE 'p99' END AS legend,
       histogram.eval_ts AS eval_ts, value
FROM ${bucket_quantiles}
