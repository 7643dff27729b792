WITH readings AS (
    SELECT *, tags['exported_instance'] AS instance_id,
           dense_rank() OVER (PARTITION BY service_name, tags['exported_instance'] ORDER BY us) AS scrape
    FROM ${series_samples}
    WHERE is_counter AND isfinite(value)
)
SELECT now.service_name, now.instance_id, make_timestamp(now.us) AS ts, make_timestamp(earlier.us) AS last_seen_ts,
       count(*) AS counters, count(*) FILTER (now.value < earlier.value) AS reset_counters
FROM readings now
JOIN readings earlier ON earlier.metric = now.metric AND earlier.labels = now.labels AND earlier.scrape = now.scrape - 1
                     AND earlier.service_name IS NOT DISTINCT FROM now.service_name
WHERE earlier.value > 0
GROUP BY ALL
HAVING reset_counters > counters / 2
