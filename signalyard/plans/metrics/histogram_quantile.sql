WITH buckets AS (
    SELECT {'service_name': service_name, 'us': us,
            'labels': [entry.key || '=' || entry.value
                       FOR entry IN map_entries(tags) IF entry.key <> 'le']} AS histogram,
           try_cast(tags['le'] AS DOUBLE) AS le, sum(value) AS count
    FROM ${series_samples}
    WHERE metric = 'otel_http_client_duration_milliseconds_bucket' AND isfinite(value)
    GROUP BY ALL
)
SELECT histogram.service_name AS service_name, coalesce(array_to_string(histogram.labels, ','), '') AS labels,
       make_timestamp(histogram.us) AS ts, q, value
FROM ${bucket_quantiles}
