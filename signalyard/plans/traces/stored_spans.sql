-- The earliest arrival of each span.
SELECT *, end_ns - start_ns AS duration_ns, status_code = 2 AS failed
FROM spans
QUALIFY row_number() OVER (PARTITION BY trace_id, span_id ORDER BY arrival_ts) = 1
