-- Each film with the ascending list of positions whose genre flag is 1.
WITH flags AS (
  UNPIVOT (SELECT item_id, COLUMNS('genre_[0-9][0-9]') FROM movies)
  ON COLUMNS('genre_[0-9][0-9]') INTO NAME gname VALUE f
), g AS (
  SELECT item_id, list(CAST(substr(gname, 7) AS INTEGER) ORDER BY gname) AS genres FROM flags WHERE f = 1 GROUP BY item_id
)
SELECT m.item_id, m.title, coalesce(g.genres, CAST([] AS INTEGER[])) AS genres,
       CAST(coalesce(len(g.genres), 0) AS INTEGER) AS n_genres
FROM movies m LEFT JOIN g USING (item_id)
