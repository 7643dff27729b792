SELECT signal, make_timestamp(ns // 1000)::DATE AS day, service_name,
       count(*) AS records, min(ns) AS first_ns, max(ns) AS last_ns
FROM (SELECT 'logs' AS signal, service_name, ts_ns AS ns FROM log_records
      UNION ALL SELECT 'metrics', service_name, epoch_us(ts) * 1000 FROM metric_samples
      UNION ALL SELECT 'traces', service_name, start_ns FROM spans)
WHERE ns >= epoch_ns(TIMESTAMP '2024-01-28 12:00:00') AND ns < epoch_ns(TIMESTAMP '2024-01-31 00:20:00')
GROUP BY ALL
