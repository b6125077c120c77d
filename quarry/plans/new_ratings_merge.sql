-- Current log ratings of known films plus each new user's latest valid answer per film when it rates it.
WITH cur AS (
  SELECT user_id, item_id, arg_max(rating, seq) AS rating FROM ratings GROUP BY user_id, item_id
), t AS (
  SELECT *, regexp_replace(rating_text, '^[ \t]+|[ \t]+$', '', 'g') AS s FROM new_ratings
), v AS (
  SELECT *, CASE WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN TRY_CAST(s AS DECIMAL(38, 0)) END AS val FROM t
), valid AS (
  SELECT * FROM v WHERE val BETWEEN 0 AND 5
), latest AS (
  SELECT user_id, item_id, arg_max(val, (entered_at, entry_id)) AS val FROM valid GROUP BY user_id, item_id
)
SELECT user_id, item_id, rating, 'log' AS origin FROM cur WHERE item_id IN (SELECT item_id FROM movies)
UNION ALL
SELECT user_id, item_id, CAST(val AS INTEGER) AS rating, 'personal' AS origin FROM latest
WHERE val > 0 AND item_id IN (SELECT item_id FROM movies)
