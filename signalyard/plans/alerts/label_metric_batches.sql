SELECT message_id, arrival_ts,
       if(document IS NULL, 'parse_error', 'metric_batches_received') AS label, 1::BIGINT AS count
FROM ${judged_messages}
WHERE signal = 'metrics'
