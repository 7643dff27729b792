SELECT service AS service_name, environment AS deployment_environment, own_ns AS ts_ns, line,
       make_timestamp(own_ns // 1000)::DATE AS day,
       count(*) AS copies, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM ${labelled_logs}
WHERE is_young
GROUP BY ALL
