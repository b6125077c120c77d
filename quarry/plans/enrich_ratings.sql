-- Current ratings of known viewers and films, one row per flagged genre.
WITH cur AS (
  SELECT user_id, item_id, arg_max(rating, seq) AS rating FROM ratings GROUP BY user_id, item_id
), flags AS (
  UNPIVOT (SELECT item_id, COLUMNS('genre_[0-9][0-9]') FROM movies)
  ON COLUMNS('genre_[0-9][0-9]') INTO NAME gname VALUE f
)
SELECT c.user_id, v.age, c.item_id, CAST(substr(f.gname, 7) AS INTEGER) AS genre, c.rating
FROM cur c JOIN viewers v USING (user_id) JOIN flags f ON f.item_id = c.item_id AND f.f = 1
