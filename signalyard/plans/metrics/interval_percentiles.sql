SELECT service_name, instance_id, make_timestamp((epoch_us(ts) + 9999999) // 10000000 * 10000000) AS ts,
       count(*) AS readings, quantile_cont(delay_ns, 0.5) / 1e9 AS p50_seconds,
       quantile_cont(delay_ns, 0.99) / 1e9 AS p99_seconds
FROM loop_delays
WHERE delay_ns >= 0
GROUP BY ALL
