WITH stepped AS (
    SELECT *, lag(value) OVER (PARTITION BY metric, service_name, labels ORDER BY us) AS previous
    FROM ${series_samples}
    WHERE isfinite(value)
)
SELECT metric, service_name, labels, resolution,
       make_timestamp(us - us % (resolution * 1000000::BIGINT)) AS window_start,
       count(*) AS samples, min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value,
       arg_max(value, us) AS last_value,
       sum(coalesce(if(value < previous, value, value - previous), 0)) FILTER (is_counter) AS increase
FROM (SELECT *, unnest([300, 3600]) AS resolution FROM stepped)
GROUP BY ALL
