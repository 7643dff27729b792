SELECT metric, service_name, labels, make_timestamp(max(us)) AS ts, arg_max(value, us) AS value
FROM ${series_samples}
WHERE NOT isnan(value)
GROUP BY ALL
