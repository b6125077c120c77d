-- Ten most similar films by the cosine of their current ratings; missing ratings count as 0.
WITH cur AS (
  SELECT user_id, item_id, arg_max(rating, seq) AS rating FROM ratings SEMI JOIN movies USING (item_id) GROUP BY user_id, item_id
), size AS (SELECT item_id, sum(rating * rating) AS squares FROM cur GROUP BY 1),
pairs AS (
  SELECT a.item_id, b.item_id AS other, count(*) AS n_common, sum(a.rating * b.rating) AS product
  FROM cur a JOIN cur b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY 1, 2
), scored AS (
  SELECT p.item_id, p.other, p.n_common, p.product / sqrt(CAST(s.squares AS DOUBLE) * t.squares) AS similarity
  FROM pairs p JOIN size s USING (item_id) JOIN size t ON t.item_id = p.other
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY round(similarity, 9) DESC, n_common DESC, other) AS rank FROM scored
)
SELECT r.item_id, CAST(r.rank AS INTEGER) AS rank, r.other AS similar_item_id, m.title, r.n_common, r.similarity
FROM ranked r JOIN movies m ON m.item_id = r.other WHERE r.rank <= 10
