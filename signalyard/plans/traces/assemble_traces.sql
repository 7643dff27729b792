WITH gaps AS (
    SELECT *, epoch_us(arrival_ts) AS us,
           coalesce(us - lag(us) OVER (PARTITION BY trace_id ORDER BY us) > 10000000, true) AS opens
    FROM spans
)
SELECT trace_id, make_timestamp(opened) AS first_arrival, make_timestamp(max(us) + 10000000) AS flush_ts,
       count(*) AS span_count, count(*) FILTER (status_code = 2) AS error_count,
       min(start_ns) AS start_ns, max(end_ns) AS end_ns
FROM (SELECT *, max(us) FILTER (opens) OVER (PARTITION BY trace_id ORDER BY us) AS opened FROM gaps)
GROUP BY ALL
