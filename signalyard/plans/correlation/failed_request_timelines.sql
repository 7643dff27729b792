WITH entries AS (
    SELECT trace_id, start_ns AS ts_ns, 'span' AS source, span_id, service_name, name AS text FROM ${stored_spans}
    UNION ALL SELECT trace_id, ts_ns, 'event', span_id, service_name, event_name FROM ${span_events}
    UNION ALL SELECT trace_id, ts_ns, 'log', span_id, service_name, body FROM log_records
)
SELECT trace_id,
       row_number() OVER (PARTITION BY trace_id
                          ORDER BY ts_ns NULLS FIRST, list_position(['span', 'event', 'log'], source),
                                   span_id NULLS FIRST, text NULLS FIRST, service_name NULLS FIRST) AS seq,
       * EXCLUDE (trace_id)
FROM entries
WHERE trace_id IN (SELECT trace_id FROM ${stored_spans} WHERE failed)
