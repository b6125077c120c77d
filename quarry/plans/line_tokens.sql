-- Positioned words of every book line, with the nine contractions split in two.
WITH toks AS (
  SELECT line_id, book_id, regexp_extract_all(line, '[^ \t\n\r\x0B\f]+') AS ts FROM book_lines WHERE line IS NOT NULL
), split AS (
  SELECT line_id, book_id, flatten(list_transform(ts, lambda t: CASE lower(t)
    WHEN 'i''m' THEN [substr(t, 1, 1), 'a' || substr(t, 3)]
    WHEN 'i''ve' THEN [substr(t, 1, 1), 'ha' || substr(t, 3)]
    WHEN 'aren''t' THEN [substr(t, 1, 3), substr(t, 4, 1) || 'o' || substr(t, 6, 1)]
    WHEN 'can''t' THEN [substr(t, 1, 3), 'no' || substr(t, 5, 1)]
    WHEN 'didn''t' THEN [substr(t, 1, 3), substr(t, 4, 1) || 'o' || substr(t, 6, 1)]
    WHEN 'couldn''t' THEN [substr(t, 1, 5), substr(t, 6, 1) || 'o' || substr(t, 8, 1)]
    WHEN 'shouldn''t' THEN [substr(t, 1, 6), substr(t, 7, 1) || 'o' || substr(t, 9, 1)]
    WHEN 'isn''t' THEN [substr(t, 1, 2), substr(t, 3, 1) || 'o' || substr(t, 5, 1)]
    WHEN 'you''re' THEN [substr(t, 1, 3), 'a' || substr(t, 5)]
    ELSE [t] END)) AS ws
  FROM toks
)
SELECT line_id, book_id, CAST(generate_subscripts(ws, 1) - 1 AS INTEGER) AS pos, unnest(ws) AS word FROM split
