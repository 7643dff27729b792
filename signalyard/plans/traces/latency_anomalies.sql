WITH timed AS (
    SELECT *, ln(duration_ns) AS x, start_ns < epoch_ns(TIMESTAMP '2024-01-30') AS trains
    FROM ${stored_spans} WHERE duration_ns > 0
), models AS (
    SELECT service_name, name, avg(x) AS mean, stddev_samp(x) AS deviation
    FROM timed WHERE trains GROUP BY ALL HAVING count(*) >= 5 AND count(DISTINCT duration_ns) >= 2
)
SELECT trace_id, span_id, timed.service_name, timed.name, duration_ns, exp(mean) AS typical_ns,
       (x - mean) / deviation AS score, coalesce(score > 3, false) AS is_anomaly
FROM timed LEFT JOIN models ON timed.service_name IS NOT DISTINCT FROM models.service_name AND timed.name = models.name
WHERE NOT trains
