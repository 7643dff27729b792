SELECT *, records / sum(records) OVER (PARTITION BY service_name, hour_start) AS share
FROM (SELECT service_name, make_timestamp(ts_ns // 3600000000000 * 3600000000) AS hour_start,
             CASE WHEN severity_number BETWEEN 1 AND 24
                  THEN ['TRACE', 'DEBUG', 'INFO', 'WARN', 'ERROR', 'FATAL'][(severity_number + 3) // 4]
                  ELSE 'UNSPECIFIED' END AS band,
             count(*) AS records
      FROM log_records GROUP BY ALL)
