WITH RECURSIVE nodes AS (
    SELECT message_id, 1 AS depth, document AS node FROM ${judged_messages} WHERE signal = 'logs'
    UNION ALL
    SELECT message_id, depth + 1,
           unnest(CASE WHEN json_type(child) = 'ARRAY' THEN child -> '$[*]' ELSE [NULL::JSON] END)
    FROM (SELECT *, list_reverse(node -> '$.*')[
                     list_position(list_reverse(json_keys(node)), ['resourceLogs', 'scopeLogs', 'logRecords'][depth])
                 ] AS child
          FROM nodes WHERE depth < 4)
    WHERE child IS NOT NULL
), severities AS (
    SELECT *, CASE WHEN depth = 4 THEN
                  list_reverse(node -> '$.*')[list_position(list_reverse(json_keys(node)), 'severityNumber')]
              END AS severity
    FROM nodes
), counts AS (
    SELECT message_id,
           bool_or(json_type(node) IS DISTINCT FROM 'OBJECT'
                   OR coalesce(json_type(severity) NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE'), false)) AS flawed,
           count(*) FILTER (try_cast(severity AS DOUBLE) >= 17) AS errors,
           count(*) FILTER (depth = 4) AS records
    FROM severities GROUP BY ALL
)
SELECT message_id,
       CASE WHEN flawed THEN 'PARSE_ERROR' WHEN errors > 0 THEN 'ERROR' ELSE 'OK' END AS label,
       CASE WHEN flawed THEN 1 WHEN errors > 0 THEN errors ELSE records END AS count
FROM counts
