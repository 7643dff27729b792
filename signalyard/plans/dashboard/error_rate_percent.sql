SELECT *, CASE WHEN isnan(value) THEN NULL WHEN round(value, 6) >= 15 THEN 'red'
               WHEN round(value, 6) >= 5 THEN 'yellow' ELSE 'green' END AS status
FROM (SELECT service_name, eval_ts,
             if(sum(value) = 0, 'nan'::DOUBLE, 100 * sum(value) FILTER (is_failure) / sum(value)) AS value
      FROM ${request_rates}
      GROUP BY ALL
      HAVING bool_or(is_failure))
