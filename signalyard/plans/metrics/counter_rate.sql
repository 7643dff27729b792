SELECT metric, service_name, labels, eval_ts, value FROM ${series_rates} WHERE seconds = 60
