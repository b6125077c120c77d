-- Per viewer, rows 1-10 (ua) or 11-20 (ub) in seq order are test, the rest base.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS r FROM ratings
)
SELECT v.variant, CASE WHEN r.r BETWEEN v.a AND v.b THEN 'test' ELSE 'base' END AS split,
       user_id, item_id, rating, ts, seq
FROM r CROSS JOIN (VALUES ('ua', 1, 10), ('ub', 11, 20)) v(variant, a, b)
