-- Latest version (greatest seq) of every (user, film) pair, with its version count and catalogue flag.
WITH v AS (
  SELECT user_id, item_id, arg_max({'rating': rating, 'ts': ts, 'seq': seq}, seq) AS top, count(DISTINCT seq) AS nv
  FROM ratings GROUP BY user_id, item_id
)
SELECT user_id, item_id, top.rating AS rating, top.ts AS ts, top.seq AS seq, CAST(nv AS INTEGER) AS n_versions,
       item_id IN (SELECT item_id FROM movies) AS known_item
FROM v
