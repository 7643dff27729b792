SELECT metric, service_name, labels, make_timestamp(((us + 14999999) // 15000000 + ahead) * 15000000) AS eval_ts,
       count(*) AS samples, min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value
FROM (SELECT *, unnest(range(20)) AS ahead FROM ${series_samples} WHERE NOT is_counter AND isfinite(value))
GROUP BY ALL
