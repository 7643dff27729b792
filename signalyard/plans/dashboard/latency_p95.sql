SELECT service_name, eval_ts, value,
       CASE WHEN isnan(value) THEN NULL WHEN round(value, 6) >= 500 THEN 'red'
            WHEN round(value, 6) >= 100 THEN 'yellow' ELSE 'green' END AS status
FROM ${latency_percentiles}
WHERE legend = 'p95'
