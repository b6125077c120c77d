-- Number of distinct (w1, w2) pairs in the corpus.
WITH toks AS (
  SELECT regexp_extract_all(lower(line), '[^ \t\n\r\x0B\f]+') AS ts FROM book_lines WHERE line IS NOT NULL
), pairs AS (
  SELECT ts[i] AS w1, ts[i + 1] AS w2 FROM toks, range(1, len(ts)) r(i)
)
SELECT count(*) AS n FROM (SELECT DISTINCT w1, w2 FROM pairs)
