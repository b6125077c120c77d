-- Typed answers classified: a whole number 0-5 after trimming spaces and tabs; 0 means not seen.
WITH t AS (
  SELECT *, regexp_replace(rating_text, '^[ \t]+|[ \t]+$', '', 'g') AS s FROM new_ratings
), v AS (
  SELECT *, CASE WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN TRY_CAST(s AS DECIMAL(38, 0)) END AS val FROM t
)
SELECT entry_id, user_id, item_id, rating_text,
       CASE WHEN val IS NULL OR val < 0 OR val > 5 THEN 'invalid' WHEN val = 0 THEN 'unseen' ELSE 'rated' END AS status,
       CASE WHEN val BETWEEN 0 AND 5 THEN CAST(val AS INTEGER) END AS rating
FROM v
