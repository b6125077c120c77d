-- Both files cleaned and coded from training-file statistics: '?' -> training mode, sorted codes, 0/1 label.
WITH modes AS (
  SELECT 'workclass' AS col, (SELECT v FROM (SELECT workclass AS v, count(*) AS n FROM census WHERE file = 'train' AND trim(workclass) <> '?' GROUP BY 1) ORDER BY n DESC, v LIMIT 1) AS m
  UNION ALL SELECT 'education' AS col, (SELECT v FROM (SELECT education AS v, count(*) AS n FROM census WHERE file = 'train' AND trim(education) <> '?' GROUP BY 1) ORDER BY n DESC, v LIMIT 1) AS m
  UNION ALL SELECT 'marital_status' AS col, (SELECT v FROM (SELECT marital_status AS v, count(*) AS n FROM census WHERE file = 'train' AND trim(marital_status) <> '?' GROUP BY 1) ORDER BY n DESC, v LIMIT 1) AS m
  UNION ALL SELECT 'occupation' AS col, (SELECT v FROM (SELECT occupation AS v, count(*) AS n FROM census WHERE file = 'train' AND trim(occupation) <> '?' GROUP BY 1) ORDER BY n DESC, v LIMIT 1) AS m
  UNION ALL SELECT 'relationship' AS col, (SELECT v FROM (SELECT relationship AS v, count(*) AS n FROM census WHERE file = 'train' AND trim(relationship) <> '?' GROUP BY 1) ORDER BY n DESC, v LIMIT 1) AS m
  UNION ALL SELECT 'race' AS col, (SELECT v FROM (SELECT race AS v, count(*) AS n FROM census WHERE file = 'train' AND trim(race) <> '?' GROUP BY 1) ORDER BY n DESC, v LIMIT 1) AS m
  UNION ALL SELECT 'sex' AS col, (SELECT v FROM (SELECT sex AS v, count(*) AS n FROM census WHERE file = 'train' AND trim(sex) <> '?' GROUP BY 1) ORDER BY n DESC, v LIMIT 1) AS m
  UNION ALL SELECT 'native_country' AS col, (SELECT v FROM (SELECT native_country AS v, count(*) AS n FROM census WHERE file = 'train' AND trim(native_country) <> '?' GROUP BY 1) ORDER BY n DESC, v LIMIT 1) AS m
), filled AS (
  SELECT record_id, file, age, fnlwgt, education_num, capital_gain, capital_loss, hours_per_week, salary,
  coalesce(CASE WHEN trim(workclass) = '?' THEN NULL ELSE workclass END, (SELECT m FROM modes WHERE col = 'workclass')) AS workclass,
  coalesce(CASE WHEN trim(education) = '?' THEN NULL ELSE education END, (SELECT m FROM modes WHERE col = 'education')) AS education,
  coalesce(CASE WHEN trim(marital_status) = '?' THEN NULL ELSE marital_status END, (SELECT m FROM modes WHERE col = 'marital_status')) AS marital_status,
  coalesce(CASE WHEN trim(occupation) = '?' THEN NULL ELSE occupation END, (SELECT m FROM modes WHERE col = 'occupation')) AS occupation,
  coalesce(CASE WHEN trim(relationship) = '?' THEN NULL ELSE relationship END, (SELECT m FROM modes WHERE col = 'relationship')) AS relationship,
  coalesce(CASE WHEN trim(race) = '?' THEN NULL ELSE race END, (SELECT m FROM modes WHERE col = 'race')) AS race,
  coalesce(CASE WHEN trim(sex) = '?' THEN NULL ELSE sex END, (SELECT m FROM modes WHERE col = 'sex')) AS sex,
  coalesce(CASE WHEN trim(native_country) = '?' THEN NULL ELSE native_country END, (SELECT m FROM modes WHERE col = 'native_country')) AS native_country
  FROM census
), vocab AS (
  SELECT 'workclass' AS col, workclass AS v, row_number() OVER (ORDER BY workclass) - 1 AS code FROM (SELECT DISTINCT workclass FROM filled WHERE file = 'train')
  UNION ALL SELECT 'education' AS col, education AS v, row_number() OVER (ORDER BY education) - 1 AS code FROM (SELECT DISTINCT education FROM filled WHERE file = 'train')
  UNION ALL SELECT 'marital_status' AS col, marital_status AS v, row_number() OVER (ORDER BY marital_status) - 1 AS code FROM (SELECT DISTINCT marital_status FROM filled WHERE file = 'train')
  UNION ALL SELECT 'occupation' AS col, occupation AS v, row_number() OVER (ORDER BY occupation) - 1 AS code FROM (SELECT DISTINCT occupation FROM filled WHERE file = 'train')
  UNION ALL SELECT 'relationship' AS col, relationship AS v, row_number() OVER (ORDER BY relationship) - 1 AS code FROM (SELECT DISTINCT relationship FROM filled WHERE file = 'train')
  UNION ALL SELECT 'race' AS col, race AS v, row_number() OVER (ORDER BY race) - 1 AS code FROM (SELECT DISTINCT race FROM filled WHERE file = 'train')
  UNION ALL SELECT 'sex' AS col, sex AS v, row_number() OVER (ORDER BY sex) - 1 AS code FROM (SELECT DISTINCT sex FROM filled WHERE file = 'train')
  UNION ALL SELECT 'native_country' AS col, native_country AS v, row_number() OVER (ORDER BY native_country) - 1 AS code FROM (SELECT DISTINCT native_country FROM filled WHERE file = 'train')
)
SELECT record_id, file,
  CAST(f.age AS DOUBLE) AS age,
  CAST(coalesce((SELECT code FROM vocab WHERE col = 'workclass' AND v = f.workclass), (SELECT count(*) FROM vocab WHERE col = 'workclass')) AS DOUBLE) AS workclass,
  CAST(f.fnlwgt AS DOUBLE) AS fnlwgt,
  CAST(coalesce((SELECT code FROM vocab WHERE col = 'education' AND v = f.education), (SELECT count(*) FROM vocab WHERE col = 'education')) AS DOUBLE) AS education,
  CAST(f.education_num AS DOUBLE) AS education_num,
  CAST(coalesce((SELECT code FROM vocab WHERE col = 'marital_status' AND v = f.marital_status), (SELECT count(*) FROM vocab WHERE col = 'marital_status')) AS DOUBLE) AS marital_status,
  CAST(coalesce((SELECT code FROM vocab WHERE col = 'occupation' AND v = f.occupation), (SELECT count(*) FROM vocab WHERE col = 'occupation')) AS DOUBLE) AS occupation,
  CAST(coalesce((SELECT code FROM vocab WHERE col = 'relationship' AND v = f.relationship), (SELECT count(*) FROM vocab WHERE col = 'relationship')) AS DOUBLE) AS relationship,
  CAST(coalesce((SELECT code FROM vocab WHERE col = 'race' AND v = f.race), (SELECT count(*) FROM vocab WHERE col = 'race')) AS DOUBLE) AS race,
  CAST(coalesce((SELECT code FROM vocab WHERE col = 'sex' AND v = f.sex), (SELECT count(*) FROM vocab WHERE col = 'sex')) AS DOUBLE) AS sex,
  CAST(f.capital_gain AS DOUBLE) AS capital_gain,
  CAST(f.capital_loss AS DOUBLE) AS capital_loss,
  CAST(f.hours_per_week AS DOUBLE) AS hours_per_week,
  CAST(coalesce((SELECT code FROM vocab WHERE col = 'native_country' AND v = f.native_country), (SELECT count(*) FROM vocab WHERE col = 'native_country')) AS DOUBLE) AS native_country,
  CASE WHEN regexp_replace(trim(salary), '[.]$', '') = '>50K' THEN 1 ELSE 0 END AS label
FROM filled f
