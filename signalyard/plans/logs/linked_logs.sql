-- Log records whose `trace_id` is the one written in the line.
SELECT * REPLACE (
    nullif(lower(regexp_extract(line, '(?:trace_id|traceID|traceid)"?[:=]"?([0-9a-fA-F]{32})', 1)), '') AS trace_id)
FROM ${labelled_logs}
