WITH calls AS (
    SELECT *, coalesce(list_position(['verbose', 'debug', 'log', 'warn', 'error', 'fatal'], level), 3) AS band,
           coalesce(message, if(payload IS NULL, 'null', json_merge_patch('{}', to_json(payload))::VARCHAR)) AS text,
           nullif(trace_id, '') AS active
    FROM app_logs
)
SELECT ts, service_name, (band * 4 - 3)::INT AS severity_number,
       ['TRACE', 'DEBUG', 'INFO', 'WARN', 'ERROR', 'FATAL'][band] AS severity_text,
       concat('trace_id=' || active || ' ', text) AS body,
       concat_ws(',', 'nestjs.context=' || nullif(context, ''),
                 if(active IS NULL, NULL, 'span_id=' || span_id), 'trace_id=' || active) AS attributes,
       concat('[', severity_text, '] ', '[' || nullif(context, '') || ']', ' ',
              if(message IS NULL AND payload IS NOT NULL, '[object Object]', text)) AS console_line
FROM calls
