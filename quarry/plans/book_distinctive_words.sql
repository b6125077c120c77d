-- Words by occurrences in the book times the logarithm of how few books have them; the first twenty of each book.
WITH t AS (SELECT book_id, unnest(regexp_extract_all(lower(line), '[^ \t\n\r\x0B\f]+')) AS word FROM book_lines WHERE line IS NOT NULL),
c AS (SELECT book_id, word, count(*) AS n FROM t GROUP BY 1, 2),
d AS (SELECT word, count(*) AS n_books FROM c GROUP BY 1),
s AS (
  SELECT book_id, word, n, n_books, n * ln(b.books / n_books) AS score
  FROM c JOIN d USING (word), (SELECT CAST(count(DISTINCT book_id) AS DOUBLE) AS books FROM c) b WHERE n_books < b.books
)
SELECT book_id, CAST(row_number() OVER (PARTITION BY book_id ORDER BY round(score, 9) DESC, word) AS INTEGER) AS rank, word, n, n_books, score
FROM s QUALIFY rank <= 20
