WITH published AS (
    SELECT (ts // 60)::BIGINT AS minute, count(*) AS alerts, sum(count)::BIGINT AS alerted FROM ${parsed_alerts}
    WHERE level = 'ERROR' AND window_seconds = 60 AND count IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
), errors AS (
    SELECT epoch_us(arrival_ts) // 60000000 + 1 AS minute, count(*) AS logged
    FROM log_records WHERE severity_number >= 17 GROUP BY ALL
)
SELECT make_timestamp(minute * 60000000) AS window_end, coalesce(alerts, 0) AS alerts, coalesce(alerted, 0) AS alerted,
       coalesce(logged, 0) AS logged, coalesce(alerted, 0) - coalesce(logged, 0) AS difference
FROM published FULL JOIN errors USING (minute)
