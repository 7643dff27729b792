SELECT service_name, 'HTTP ' || code AS legend, eval_ts, sum(value) AS value FROM ${request_rates} GROUP BY ALL
