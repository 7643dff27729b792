SELECT *, if(round(value, 6) >= 0.1, 'green', 'blue') AS status
FROM (SELECT service_name, eval_ts, sum(value) AS value FROM ${request_rates} GROUP BY ALL)
