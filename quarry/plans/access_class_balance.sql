-- Granted (1) and denied (anything else) counts and shares among labelled requests.
WITH l AS (SELECT CASE WHEN action = 1 THEN 1 ELSE 0 END AS class FROM access_log WHERE action IS NOT NULL),
c AS (SELECT class, count(*) AS n FROM l GROUP BY class),
g AS (SELECT g.class, coalesce(c.n, 0) AS n FROM (VALUES (0), (1)) g(class) LEFT JOIN c USING (class))
SELECT CAST(class AS INTEGER) AS class, CAST(n AS BIGINT) AS n,
       CASE WHEN sum(n) OVER () = 0 THEN 0.0 ELSE n / sum(n) OVER () END AS share FROM g
