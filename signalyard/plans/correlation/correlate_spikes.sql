WITH named AS (
    SELECT service_name, trace_id, min(eval_ts) AS first_spike_ts, count(DISTINCT eval_ts) AS spikes
    FROM ${error_rate_percent} JOIN ${distinct_exemplars} USING (service_name)
    WHERE status = 'red' AND name = 'http.client.duration' AND epoch_ns(eval_ts) - ts_ns BETWEEN 0 AND 59999999999
    GROUP BY ALL
), logs AS (
    SELECT trace_id, count(*) AS log_count, count(*) FILTER (severity_number >= 17) AS error_logs,
           first(body ORDER BY ts_ns, body) FILTER (severity_number >= 17 AND body IS NOT NULL) AS first_error
    FROM log_records GROUP BY ALL
)
SELECT named.*, coalesce(span_count, 0) AS span_count, coalesce(error_count, 0) AS error_spans,
       coalesce(log_count, 0) AS log_count, coalesce(error_logs, 0) AS error_logs, first_error
FROM named LEFT JOIN ${stored_traces} USING (trace_id) LEFT JOIN logs USING (trace_id)
