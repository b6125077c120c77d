-- Adjacent lower-cased tokens within one line, numbered from 0.
WITH toks AS (
  SELECT line_id, regexp_extract_all(lower(line), '[^ \t\n\r\x0B\f]+') AS ts FROM book_lines WHERE line IS NOT NULL
)
SELECT line_id, CAST(i - 1 AS INTEGER) AS pos, ts[i] AS w1, ts[i + 1] AS w2
FROM toks, range(1, len(ts)) r(i)
