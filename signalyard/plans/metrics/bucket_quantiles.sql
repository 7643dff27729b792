-- Three quantiles of each histogram in `buckets(histogram, le, count)`, which the enclosing query defines.
WITH raised AS (
    SELECT histogram, le, max(count) OVER (whole ORDER BY le) AS count, max(count) OVER whole AS total,
           count(*) OVER whole > 1 AND max(le) OVER whole = 'inf' AND total > 0 AS is_usable
    FROM buckets
    WHERE NOT isnan(le)
    WINDOW whole AS (PARTITION BY histogram)
), bounded AS (
    SELECT *, lag(le) OVER rising AS lower, lag(count, 1, 0) OVER rising AS below
    FROM raised
    WINDOW rising AS (PARTITION BY histogram ORDER BY le)
)
SELECT histogram, q,
       CASE WHEN NOT is_usable THEN 'nan'::DOUBLE
            WHEN le = 'inf' THEN lower
            WHEN lower IS NULL AND le <= 0 THEN le
            ELSE coalesce(lower, 0) + (le - coalesce(lower, 0)) * (q * total - below) / (count - below) END AS value
FROM (SELECT *, unnest([0.5, 0.95, 0.99]::DOUBLE[]) AS q FROM bounded)
WHERE NOT is_usable OR count >= q * total * (1 - 1e-9)
QUALIFY row_number() OVER (PARTITION BY histogram, q ORDER BY le) = 1
