SELECT metric, service_name, labels, make_timestamp(us) AS ts, value, make_timestamp(lag(us) OVER series) AS prev_ts,
       if(value < lag(value) OVER series, value, value - lag(value) OVER series) AS delta,
       coalesce(value < lag(value) OVER series, false) AS is_reset
FROM ${series_samples}
WHERE is_counter AND isfinite(value)
WINDOW series AS (PARTITION BY metric, service_name, labels ORDER BY us)
