WITH texts AS (SELECT DISTINCT resource, attributes FROM log_records),
entries AS (
    SELECT *, 0 AS precedence, unnest(map_entries(resource::JSON::MAP(VARCHAR, VARCHAR))) AS entry FROM texts
    UNION ALL
    SELECT *, 1, unnest(map_entries(attributes::JSON::MAP(VARCHAR, VARCHAR))) FROM texts
), winners AS (
    SELECT *, regexp_replace(entry.key, '[^A-Za-z0-9]', '_', 'g') AS clean
    FROM entries
    WHERE precedence = 1 OR entry.key <> 'deployment.environment'
    QUALIFY row_number() OVER (PARTITION BY resource, attributes, clean ORDER BY precedence DESC, entry.key DESC) = 1
), shown AS (
    SELECT resource, attributes, string_agg(clean || '=' || entry.value, ',' ORDER BY clean) AS metadata
    FROM winners GROUP BY ALL
)
SELECT ts_ns, labels, line, coalesce(metadata, '') AS metadata
FROM ${labelled_logs} LEFT JOIN shown USING (resource, attributes)
