-- Ten films in order of the seeded hash H(0, item_id), then item_id.
WITH h AS (
  SELECT item_id, title, CAST(('0x' || substr(md5('0:' || CAST(item_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296 AS h
  FROM movies
)
SELECT CAST(row_number() OVER (ORDER BY h, item_id) AS INTEGER) AS rank, item_id, title FROM h ORDER BY h, item_id LIMIT 10
