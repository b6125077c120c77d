-- The log numbered 1..n in ascending seq (copies of a row are identical).
SELECT row_number() OVER (ORDER BY seq) AS idx, user_id, item_id, rating, ts, seq FROM ratings
