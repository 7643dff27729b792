-- Log records with their stream labels, line, and age on arrival.
SELECT *,
       coalesce(nullif(service_name, ''), 'unknown_service') AS service,
       nullif(resource ->> '$."deployment.environment"', '') AS environment,
       concat_ws(',', 'deployment_environment=' || environment, 'service_name=' || service) AS labels,
       coalesce(body, '') AS line,
       if(ts_ns = 0, epoch_us(arrival_ts) * 1000, ts_ns) AS own_ns,
       epoch_us(arrival_ts) * 1000 - own_ns AS age_ns,
       age_ns <= 168 * 3600000000000 AS is_young
FROM log_records
