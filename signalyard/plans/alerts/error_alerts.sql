SELECT *, printf('{"level": "ERROR", "count": %d, "window_seconds": 60, "ts": %d}', count, ts) AS message
FROM (SELECT 'ERROR' AS level, sum(count)::BIGINT AS count, 60 AS window_seconds,
             epoch_us(arrival_ts) // 60000000 * 60 + 60 AS ts
      FROM ${classify_log_batches} JOIN log_messages USING (message_id)
      WHERE label = 'ERROR'
      GROUP BY ALL)
