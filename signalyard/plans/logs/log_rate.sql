SELECT service AS service_name, environment AS deployment_environment,
       make_timestamp(((ts_ns + 14999999999) // 15000000000 + ahead) * 15000000) AS eval_ts,
       count(*) AS lines, count(*) / 60 AS rate, count(*) FILTER (severity_number >= 17) / 60 AS error_rate
FROM (SELECT *, unnest(range(4)) AS ahead FROM ${labelled_logs})
GROUP BY ALL
