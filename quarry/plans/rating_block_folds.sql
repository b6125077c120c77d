-- Five consecutive equal test blocks of the log in seq order, each fold with its base rows.
WITH idx AS (
  SELECT *, row_number() OVER (ORDER BY seq) AS i, count(*) OVER () AS n FROM ratings
)
SELECT CAST(f.fold AS INTEGER) AS fold,
       CASE WHEN floor((i - 1) * 5 / n) + 1 = f.fold THEN 'test' ELSE 'base' END AS split,
       user_id, item_id, rating, ts, seq
FROM idx CROSS JOIN range(1, 6) f(fold)
