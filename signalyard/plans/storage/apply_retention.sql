SELECT utc::DATE AS day, metric, count(*) FILTER (stays) AS kept, count(*) FILTER (NOT stays) AS expired,
       min(utc) FILTER (stays) AS oldest_ts
FROM (SELECT metric, make_timestamp(epoch_us(ts)) AS utc, utc >= TIMESTAMP '2024-01-16 00:30:00' AS stays
      FROM metric_samples)
GROUP BY ALL
