WITH held AS (
    SELECT *, list_sort(map_entries(attributes::JSON::MAP(VARCHAR, VARCHAR))) AS entries,
           ((epoch_us(ts) + 14999999) // 15000000 + unnest(range(20))) * 15000000 AS step
    FROM metric_points
    WHERE kind IN ('gauge', 'sum') AND value IS NOT NULL
)
SELECT name, service_name, instance_id,
       coalesce(array_to_string([entry.key || '=' || entry.value FOR entry IN entries], ','), '') AS attributes,
       make_timestamp(step) AS scrape_ts, ts AS point_ts, value
FROM held
QUALIFY row_number() OVER (PARTITION BY name, service_name, instance_id, entries, step
                           ORDER BY ts DESC, arrival_ts DESC, value DESC) = 1
