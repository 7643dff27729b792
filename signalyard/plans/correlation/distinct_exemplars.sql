-- Each exemplar that has a trace id, once.
SELECT DISTINCT * FROM (SELECT name, service_name, unnest(exemplars, recursive := true) FROM metric_points)
WHERE trace_id <> ''
