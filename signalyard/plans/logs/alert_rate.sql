SELECT level, make_timestamp(((try_cast(ts_ns AS BIGINT) + 14999999999) // 15000000000 + ahead) * 15000000) AS eval_ts,
       count(*) AS alerts, count(*) / 60 AS rate
FROM (SELECT *, unnest(range(4)) AS ahead FROM ${parsed_alerts})
WHERE eval_ts IS NOT NULL
GROUP BY ALL
