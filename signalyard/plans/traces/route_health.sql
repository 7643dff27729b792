SELECT service_name, attributes ->> '$."http.route"' AS route,
       make_timestamp(start_ns // 60000000000 * 60000000) AS minute_start,
       count(*) AS requests, count(*) FILTER (failed) AS errors,
       avg(ms) AS avg_ms, quantile_cont(ms, 0.95) AS p95_ms, max(ms) AS max_ms
FROM (SELECT *, greatest(duration_ns, 0) / 1e6 AS ms FROM ${stored_spans} WHERE kind = 2)
GROUP BY ALL
