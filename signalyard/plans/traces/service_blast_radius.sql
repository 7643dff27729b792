-- No shortest chain has more calls than there are callers.
WITH RECURSIVE calls AS ${service_graph},
chains AS (
    SELECT callee AS service_name, caller AS dependent, 1 AS hops FROM calls
    UNION
    SELECT service_name, caller, hops + 1 FROM chains JOIN calls ON callee = dependent
    WHERE hops < (SELECT count(DISTINCT caller) FROM calls)
)
SELECT service_name, dependent, min(hops) AS hops FROM chains WHERE dependent <> service_name GROUP BY ALL
