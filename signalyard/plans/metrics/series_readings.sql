-- The latest sample of each series in the five minutes up to each step.
SELECT metric, service_name, labels, make_timestamp(((us + 14999999) // 15000000 + ahead) * 15000000) AS eval_ts,
       make_timestamp(max(us)) AS sample_ts, arg_max(value, us) AS value, space
FROM (SELECT *, coalesce(tags['v8js_heap_space_name'], '') AS space, unnest(range(20)) AS ahead FROM ${series_samples})
GROUP BY ALL
