-- Every message of the four topics, with its text as `document` if that is exactly one strict JSON value.
-- DuckDB also accepts trailing commas, NaN and infinities, so those are looked for outside of strings.
SELECT *,
       CASE WHEN json_valid(value)
             AND NOT regexp_matches(regexp_replace(value, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
            THEN value::JSON END AS document
FROM (SELECT 'logs' AS signal, * FROM log_messages
      UNION ALL SELECT 'metrics', * FROM metric_messages
      UNION ALL SELECT 'traces', * FROM span_messages
      UNION ALL SELECT 'alerts', * FROM alert_messages)
