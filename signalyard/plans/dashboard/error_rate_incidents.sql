WITH red AS (
    SELECT *, eval_ts - INTERVAL 15 SECONDS IS DISTINCT FROM
              lag(eval_ts) OVER (PARTITION BY service_name ORDER BY eval_ts) AS opens
    FROM ${error_rate_percent}
    WHERE status = 'red'
)
SELECT service_name, start_ts, max(eval_ts) AS end_ts, count(*) AS red_steps,
       max(value) AS peak_percent, avg(value) AS avg_percent
FROM (SELECT *, max(eval_ts) FILTER (opens) OVER (PARTITION BY service_name ORDER BY eval_ts) AS start_ts FROM red)
GROUP BY ALL
