SELECT message_id,
       CASE WHEN line IS NULL OR reply = 1 THEN 'ERROR' WHEN reply = 0 THEN 'HTTP_ERROR'
            WHEN reply = 2 THEN 'FAIL' ELSE 'OK' END AS outcome,
       CASE WHEN line IS NULL OR reply = 1 THEN NULL WHEN reply = 0 THEN 503
            WHEN reply = 2 THEN 304 ELSE 204 END AS status,
       (line IS NOT NULL)::INT AS attempts
FROM (SELECT message_id, (message_id % 20 + 20) % 20 AS reply FROM alert_messages)
LEFT JOIN ${parsed_alerts} USING (message_id)
