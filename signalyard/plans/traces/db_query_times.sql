WITH marks AS (
    SELECT *, CASE WHEN event_name = 'db.query.start' AND lead(event_name) OVER timeline = 'db.query.end'
                   THEN lead(ts_ns) OVER timeline - ts_ns END AS took
    FROM ${span_events}
    WHERE event_name IN ('db.query.start', 'db.query.end') AND ts_ns IS NOT NULL
    WINDOW timeline AS (PARTITION BY trace_id, span_id ORDER BY ts_ns, position)
), per_span AS (
    SELECT trace_id, span_id, count(*) AS marks, count(took) AS queries, sum(took) AS took, max(took) AS longest
    FROM marks GROUP BY ALL
)
SELECT service_name, name, count(*) AS span_count, sum(queries)::BIGINT AS queries,
       sum(marks - 2 * queries)::BIGINT AS unpaired, coalesce(sum(took), 0)::BIGINT AS query_ns,
       max(longest) AS max_query_ns, sum(greatest(duration_ns, 0))::BIGINT AS span_ns
FROM per_span JOIN ${stored_spans} USING (trace_id, span_id)
GROUP BY ALL
