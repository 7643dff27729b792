SELECT *, if(round(value, 6) >= 0.01, 'red', 'green') AS status
FROM (SELECT service_name, eval_ts, sum(value) AS value FROM ${request_rates} WHERE is_failure GROUP BY ALL)
