-- Each sample once, with its time as `us` in microseconds and its labels as a map `tags` and as text.
-- The value goes through text because DuckDB concludes from Parquet statistics that there is no NaN.
SELECT metric, service_name, us, value, map_from_entries(entries) AS tags,
       coalesce(array_to_string([entry.key || '=' || entry.value FOR entry IN entries], ','), '') AS labels,
       regexp_matches(metric, '_(total|count|sum|bucket)$') AS is_counter
FROM (SELECT DISTINCT metric, service_name, epoch_us(ts) AS us, value::VARCHAR::DOUBLE AS value,
             list_sort(map_entries(labels::JSON::MAP(VARCHAR, VARCHAR))) AS entries
      FROM metric_samples)
