-- The ten most frequent bigrams, ties by w1 then w2.
WITH toks AS (
  SELECT regexp_extract_all(lower(line), '[^ \t\n\r\x0B\f]+') AS ts FROM book_lines WHERE line IS NOT NULL
), counts AS (
  SELECT ts[i] AS w1, ts[i + 1] AS w2, count(*) AS n FROM toks, range(1, len(ts)) r(i) GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, w1, w2) AS INTEGER) AS rank, w1, w2, n
FROM counts ORDER BY n DESC, w1, w2 LIMIT 10
