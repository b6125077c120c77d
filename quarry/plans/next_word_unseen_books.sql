-- Each book's pairs against the most frequent follower of the first word in all other books.
WITH toks AS (SELECT book_id, regexp_extract_all(lower(line), '[^ \t\n\r\x0B\f]+') AS ts FROM book_lines WHERE line IS NOT NULL),
own AS (SELECT book_id, ts[i] AS w1, ts[i + 1] AS w2, count(*) AS n FROM toks, range(1, len(ts)) r(i) GROUP BY ALL),
books AS (SELECT DISTINCT book_id, w1 FROM own),
other AS (SELECT b.book_id, b.w1, o.w2, sum(o.n) AS n FROM books b JOIN own o ON o.w1 = b.w1 AND o.book_id <> b.book_id GROUP BY ALL),
guess AS (SELECT book_id, w1, w2 AS guess FROM other QUALIFY row_number() OVER (PARTITION BY book_id, w1 ORDER BY n DESC, w2) = 1)
SELECT book_id, CAST(sum(n) AS BIGINT) AS n_pairs, CAST(sum(CASE WHEN guess IS NULL THEN 0 ELSE n END) AS BIGINT) AS n_guessed,
       CAST(sum(CASE WHEN guess = w2 THEN n ELSE 0 END) AS BIGINT) AS n_right, sum(CASE WHEN guess = w2 THEN n ELSE 0 END) / sum(n) AS accuracy
FROM own LEFT JOIN guess USING (book_id, w1) GROUP BY book_id
