SELECT signal, message_id,
       unnest(CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN ['rejects']
                   WHEN signal = 'logs' THEN ['log_topic', 'log_store']
                   WHEN signal = 'metrics' THEN ['metric_topic', 'metric_store']
                   ELSE ['console', 'trace_store'] END) AS destination,
       arrival_ts, coalesce(strlen(value), 0) AS bytes
FROM ${judged_messages}
WHERE signal <> 'alerts'
