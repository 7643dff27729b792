SELECT service_name, make_timestamp(own_ns // 60000000000 * 60000000) AS minute_start, count(*) AS records,
       count(*) FILTER (severity_number >= 17) AS errors, max(arrival_ts) AS last_arrival
FROM ${labelled_logs}
WHERE is_young
GROUP BY ALL
