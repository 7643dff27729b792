WITH minutes AS (
    SELECT service_name, epoch_us(arrival_ts) // 60000000 AS minute, count(*) AS errors
    FROM log_records WHERE severity_number >= 17 GROUP BY ALL
), compared AS (
    SELECT *, (SELECT coalesce(sum(errors), 0) FROM minutes past
               WHERE past.service_name IS NOT DISTINCT FROM now.service_name
                 AND now.minute - past.minute BETWEEN 1 AND 10) AS earlier
    FROM minutes now
)
SELECT service_name, make_timestamp(minute * 60000000) AS minute_start, errors, earlier / 10 AS baseline,
       errors >= 3 AND errors * 10 >= earlier * 3 AS is_spike
FROM compared
