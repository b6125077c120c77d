-- Mean current rating per viewer and genre, 0.0 where the viewer rated nothing in it.
WITH cur AS (
  SELECT user_id, item_id, arg_max(rating, seq) AS rating FROM ratings GROUP BY user_id, item_id
), flags AS (
  UNPIVOT (SELECT item_id, COLUMNS('genre_[0-9][0-9]') FROM movies)
  ON COLUMNS('genre_[0-9][0-9]') INTO NAME gname VALUE f
), e AS (
  SELECT c.user_id, CAST(substr(f.gname, 7) AS INTEGER) AS genre, c.rating
  FROM cur c JOIN viewers v USING (user_id) JOIN flags f ON f.item_id = c.item_id AND f.f = 1
), s AS (SELECT user_id, genre, count(*) AS n, sum(rating) AS total FROM e GROUP BY 1, 2)
SELECT v.user_id, CAST(g.genre AS INTEGER) AS genre, v.age,
       CASE WHEN s.n IS NULL THEN 0.0 ELSE s.total / s.n END AS mean_rating
FROM viewers v CROSS JOIN range(0, 19) g(genre) LEFT JOIN s ON s.user_id = v.user_id AND s.genre = g.genre
