-- The rate of every counter at each step, over ranges of 60 and of 300 `seconds`.
WITH previous AS (
    SELECT * EXCLUDE (tags), coalesce(tags['http_status_code'], '') AS code, try_cast(tags['le'] AS DOUBLE) AS le,
           lag(us) OVER series AS previous_us, lag(value) OVER series AS previous_value
    FROM ${series_samples}
    WHERE is_counter AND isfinite(value)
    WINDOW series AS (PARTITION BY metric, service_name, labels ORDER BY us)
), seen AS (
    SELECT *, ((us + 14999999) // 15000000 + unnest(range(seconds // 15))) * 15000000 AS step
    FROM (SELECT *, unnest([60, 300]) AS seconds FROM previous)
), ranges AS (
    SELECT metric, service_name, labels, code, le, seconds, step,
           count(*) - 1 AS gaps, max(us) - min(us) AS span, arg_min(value, us) AS opening,
           min(us) - step + seconds * 1000000 AS head, step - max(us) AS tail,
           arg_max(value, us) - arg_min(value, us) + coalesce(sum(previous_value) FILTER (
               value < previous_value AND previous_us > step - seconds * 1000000), 0) AS increase
    FROM seen
    GROUP BY metric, service_name, labels, code, le, seconds, step
    HAVING count(*) >= 2
), edges AS (
    SELECT * REPLACE (if(head * gaps * 10 >= span * 11, span / gaps / 2, head) AS head,
                      if(tail * gaps * 10 >= span * 11, span / gaps / 2, tail) AS tail)
    FROM ranges
)
SELECT metric, service_name, labels, code, le, seconds, make_timestamp(step) AS eval_ts,
       increase * (span + if(increase > 0 AND opening >= 0, least(head, span * opening / increase), head) + tail)
           / span / seconds AS value
FROM edges
