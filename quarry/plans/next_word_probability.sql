-- Share of each follower w2 among all bigrams starting with w1.
WITH toks AS (
  SELECT regexp_extract_all(lower(line), '[^ \t\n\r\x0B\f]+') AS ts FROM book_lines WHERE line IS NOT NULL
), counts AS (
  SELECT ts[i] AS w1, ts[i + 1] AS w2, count(*) AS n FROM toks, range(1, len(ts)) r(i) GROUP BY 1, 2
), shares AS (
  SELECT w1, w2, n, sum(n) OVER (PARTITION BY w1) AS total FROM counts
)
SELECT w1, w2, n, CAST(total AS BIGINT) AS total, n / total AS p, CAST(round(n / total * 100) AS INTEGER) AS pct FROM shares
