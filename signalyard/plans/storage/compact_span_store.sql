SELECT trace_id, make_timestamp(trace_start // 1000)::DATE AS day,
       span_count, landed - span_count AS removed, landed_days
FROM ${stored_traces}
JOIN (SELECT trace_id, count(*) AS landed, count(DISTINCT epoch_us(arrival_ts) // 86400000000)::INT AS landed_days
      FROM spans GROUP BY ALL) USING (trace_id)
