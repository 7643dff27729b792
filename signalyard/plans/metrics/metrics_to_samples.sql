WITH points AS (SELECT row_number() OVER () AS point, * FROM metric_points),
entries AS (
    SELECT point, regexp_replace(entry.key, '[^A-Za-z0-9]', '_', 'g') AS key, 0 AS precedence, entry.value AS value
    FROM (SELECT point, unnest(map_entries(attributes::JSON::MAP(VARCHAR, VARCHAR))) AS entry FROM points)
    UNION ALL
    SELECT point, unnest(['job', 'instance']), 1, unnest([service_name, instance_id]) FROM points
), shown AS (
    SELECT point, string_agg(key || '=' || value, ',' ORDER BY key) AS labels
    FROM (FROM entries WHERE value IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY point, key ORDER BY precedence DESC, value DESC) = 1)
    GROUP BY ALL
), samples AS (
    SELECT point, '' AS suffix, NULL::DOUBLE AS le, value AS reading FROM points WHERE kind IN ('gauge', 'sum')
    UNION ALL
    SELECT point, unnest(['_count', '_sum']), NULL, unnest([count::DOUBLE, sum]) FROM points WHERE kind = 'histogram'
    UNION ALL
    SELECT point, '_bucket', coalesce(bounds[bucket], 'inf'), list_sum(bucket_counts[:bucket])
    FROM (SELECT *, generate_subscripts(bucket_counts, 1) AS bucket FROM points
          WHERE kind = 'histogram' AND len(bucket_counts) = coalesce(len(bounds), 0) + 1)
)
SELECT concat('otel_', regexp_replace(name, '[^A-Za-z0-9]', '_', 'g'),
              CASE unit WHEN 'ms' THEN '_milliseconds' WHEN 's' THEN '_seconds' WHEN 'By' THEN '_bytes' END,
              CASE WHEN kind = 'sum' AND is_monotonic THEN '_total' END, suffix) AS metric,
       coalesce(labels, '') AS labels, le, ts, reading AS value
FROM samples JOIN points USING (point) LEFT JOIN shown USING (point)
WHERE reading IS NOT NULL
