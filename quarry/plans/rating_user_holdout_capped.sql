-- Each viewer's ratings 1-10 or 11-20 in load order are test rows, numbered over all viewers in load order.
WITH p AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS r FROM ratings),
v AS (SELECT * FROM p, (VALUES ('ua', 1, 10), ('ub', 11, 20)) t(variant, a, b))
SELECT variant, CASE WHEN r BETWEEN a AND b THEN 'test' ELSE 'base' END AS split,
       CASE WHEN r BETWEEN a AND b THEN row_number() OVER (PARTITION BY variant, r BETWEEN a AND b ORDER BY seq) END AS test_no,
       user_id, item_id, rating, ts, seq
FROM v
