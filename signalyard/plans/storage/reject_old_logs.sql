SELECT service_name, make_timestamp(epoch_us(arrival_ts))::DATE AS arrival_day,
       count(*) FILTER (is_young) AS accepted, count(*) FILTER (NOT is_young) AS refused, max(age_ns) AS max_age_ns
FROM ${labelled_logs}
GROUP BY ALL
