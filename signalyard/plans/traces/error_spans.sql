SELECT trace_id, span_id, service_name, name, start_ns, duration_ns, status_message,
       thrown ->> '$."exception.type"' AS exception_type, thrown ->> '$."exception.message"' AS exception_message,
       thrown ->> '$."exception.stacktrace"' AS stacktrace
FROM (SELECT *, ([event.attributes FOR event IN events IF event.name = 'exception'])[1] AS thrown
      FROM ${stored_spans} WHERE failed)
