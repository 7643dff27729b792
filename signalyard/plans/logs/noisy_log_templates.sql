SELECT regexp_replace(body, '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '#', 'g') AS template, count(*) AS lines
FROM log_records
WHERE body IS NOT NULL
GROUP BY ALL
HAVING lines * 200 >= (SELECT count(body) FROM log_records)
