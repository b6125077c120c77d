-- Requests per combination of two or three of the eight codes, and how many of them are labelled.
WITH codes AS (
  UNPIVOT (SELECT request_id, action, resource, mgr_id, role_rollup_1, role_rollup_2, role_deptname, role_title, role_family_desc, role_family FROM access_log)
  ON resource, mgr_id, role_rollup_1, role_rollup_2, role_deptname, role_title, role_family_desc, role_family INTO NAME name VALUE code
), c AS (
  SELECT *, list_position(['resource', 'mgr_id', 'role_rollup_1', 'role_rollup_2', 'role_deptname', 'role_title', 'role_family_desc', 'role_family'], name) AS place FROM codes
), two AS (
  SELECT a.request_id, a.action, b.place, a.name || '+' || b.name AS combo, a.code || ':' || b.code AS value
  FROM c a JOIN c b ON a.request_id = b.request_id AND a.place < b.place
), every AS (
  SELECT 2 AS degree, action, combo, value FROM two
  UNION ALL
  SELECT 3, two.action, combo || '+' || c.name, value || ':' || c.code FROM two JOIN c ON two.request_id = c.request_id AND two.place < c.place
)
SELECT CAST(degree AS INTEGER) AS degree, combo, value, count(*) AS n, count(action) AS n_labelled FROM every GROUP BY 1, 2, 3
