-- The alert messages that are JSON objects. The three numbers are null unless written as integers.
WITH fields AS (
    SELECT *, [list_reverse(document -> '$.*')[list_position(list_reverse(json_keys(document)), key)]
               FOR key IN ['level', 'count', 'window_seconds', 'ts']] AS found
    FROM ${judged_messages}
    WHERE signal = 'alerts' AND json_type(document) = 'OBJECT'
), typed AS (
    SELECT *, [if(json_type(field) IN ('UBIGINT', 'BIGINT'), try_cast(field AS HUGEINT), NULL)
               FOR field IN found] AS whole
    FROM fields
)
SELECT message_id, value AS line,
       CASE WHEN found[1] IS NULL THEN 'UNKNOWN' ELSE coalesce(found[1] ->> '$', 'None') END AS level,
       whole[2] AS count, whole[3] AS window_seconds, whole[4] AS ts,
       coalesce(whole[4] * 1000000000, epoch_us(arrival_ts) * 1000)::VARCHAR AS ts_ns
FROM typed
