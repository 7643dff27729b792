WITH requests AS (
    SELECT service_name, instance_id, status_code, duration_ms, (epoch_us(ts) + 9999999) // 10000000 AS export,
           max(export) OVER (PARTITION BY service_name, instance_id) AS last_export,
           len([bound FOR bound IN [0, 5, 10, 25, 50, 75, 100, 250, 500, 750, 1000, 2500, 5000, 7500, 10000]
                IF bound < duration_ms]) AS bucket
    FROM request_timings
    WHERE isfinite(duration_ms) AND duration_ms >= 0
), exports AS (
    SELECT service_name, instance_id, status_code, make_timestamp(covering * 10000000) AS ts,
           count(*) AS count, sum(duration_ms) AS sum, histogram(bucket) AS buckets
    FROM (SELECT *, unnest(generate_series(export, last_export)) AS covering FROM requests)
    GROUP BY ALL
)
SELECT * EXCLUDE (buckets),
       array_to_string([coalesce(buckets[bucket], 0) FOR bucket IN range(16)], ',') AS bucket_counts
FROM exports
