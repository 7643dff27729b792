WITH scrapes AS (
    SELECT *, us - lag(us) OVER (PARTITION BY service_name, labels ORDER BY us) > 300000000 AS after_gap
    FROM ${series_samples}
    WHERE metric = 'up' AND isfinite(value)
), stretches AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY service_name, labels ORDER BY us) AS stretch FROM scrapes
), followed AS (
    SELECT *, min(us) FILTER (value <> 0)
              OVER (PARTITION BY service_name, labels, stretch ORDER BY us DESC) AS next_success
    FROM stretches
)
SELECT service_name, labels, make_timestamp(min(us)) AS down_ts, make_timestamp(next_success) AS recovered_ts
FROM followed
WHERE value = 0
GROUP BY service_name, labels, stretch, next_success
