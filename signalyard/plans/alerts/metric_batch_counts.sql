SELECT *, printf('[METRICS] %s: %d batches/10s', label, count) AS line
FROM (SELECT make_timestamp(epoch_us(arrival_ts) // 10000000 * 10000000) AS window_start, label, count(*) AS count
      FROM ${label_metric_batches}
      GROUP BY ALL)
