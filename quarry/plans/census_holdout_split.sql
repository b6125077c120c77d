-- Training-file rows with H(42, record_id) < 0.3 validate, the rest train; test-file rows test.
SELECT record_id, CASE WHEN file = 'test' THEN 'test'
  WHEN CAST(('0x' || substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296 < 0.3 THEN 'valid'
  ELSE 'train' END AS split
FROM census
