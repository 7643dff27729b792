SELECT trace_id, span_id, (place - 1)::INT AS position, service_name, name AS span_name, event.name AS event_name,
       event.ts_ns AS ts_ns, event.ts_ns - start_ns AS offset_ns,
       coalesce(array_to_string([entry.key || '=' || entry.value FOR entry IN
           list_sort(map_entries(event.attributes::JSON::MAP(VARCHAR, VARCHAR)))], ','), '') AS attributes
FROM (SELECT *, unnest(events) AS event, generate_subscripts(events, 1) AS place FROM ${stored_spans})
