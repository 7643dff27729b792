SELECT label, label_value, make_timestamp(ts_ns // 60000000000 * 60000000) AS minute_start,
       count(*) AS lines, sum(strlen(line))::BIGINT AS bytes
FROM (SELECT *, unnest(['service_name', 'deployment_environment']) AS label,
             unnest([service, environment]) AS label_value
      FROM ${labelled_logs})
WHERE label_value IS NOT NULL
GROUP BY ALL
