WITH finite AS (FROM ${series_samples} WHERE isfinite(value) AND metric LIKE 'otel_v8js_memory_heap_%'),
gaps AS (
    SELECT *, coalesce(us - lag(us) OVER (PARTITION BY service_name, labels ORDER BY us) > 300000000, true) AS opens
    FROM finite WHERE metric = 'otel_v8js_memory_heap_used_bytes'
), runs AS (
    SELECT *, max(us) FILTER (opens) OVER (PARTITION BY service_name, labels ORDER BY us) AS start_us FROM gaps
), fits AS (
    SELECT service_name, labels, start_us, max(us) AS end_us, count(*) AS samples,
           avg(value) AS mean, avg((us - start_us) / 1e6) AS middle,
           if(min(value) = max(value), 0, regr_slope(value, (us - start_us) / 1e6)) AS slope
    FROM runs GROUP BY ALL HAVING samples >= 5
), limited AS (
    SELECT *, mean + slope * ((end_us - start_us) / 1e6 - middle) AS fitted_bytes,
           (SELECT arg_max(value, us) FROM finite
            WHERE metric = 'otel_v8js_memory_heap_limit_bytes' AND us BETWEEN start_us AND end_us
              AND finite.service_name IS NOT DISTINCT FROM fits.service_name
              AND finite.labels = fits.labels) AS limit_bytes
    FROM fits
)
SELECT service_name, labels, make_timestamp(start_us) AS start_ts, make_timestamp(end_us) AS end_ts, samples,
       slope AS bytes_per_second, fitted_bytes, limit_bytes,
       if(slope >= 1 AND limit_bytes IS NOT NULL,
          greatest((limit_bytes - fitted_bytes) / slope, 0), NULL) AS seconds_to_limit
FROM limited
