-- One category per request for every pair and triple of the eight codes, in column order.
WITH v AS (SELECT request_id, "column", CAST(value AS VARCHAR) AS value FROM (UNPIVOT (SELECT request_id, resource, mgr_id,
            role_rollup_1, role_rollup_2, role_deptname, role_title, role_family_desc, role_family FROM access_log)
           ON resource, mgr_id, role_rollup_1, role_rollup_2, role_deptname, role_title, role_family_desc, role_family
           INTO NAME "column" VALUE value)),
o AS (SELECT * FROM (VALUES ('resource', 0), ('mgr_id', 1), ('role_rollup_1', 2), ('role_rollup_2', 3),
        ('role_deptname', 4), ('role_title', 5), ('role_family_desc', 6), ('role_family', 7)) o("column", ci)),
w AS (SELECT v.*, o.ci FROM v JOIN o USING ("column"))
SELECT a.request_id, 2 AS degree, a."column" || '+' || b."column" AS combo, a.value || ':' || b.value AS value
FROM w a JOIN w b ON a.request_id = b.request_id AND a.ci < b.ci
UNION ALL
SELECT a.request_id, 3 AS degree, a."column" || '+' || b."column" || '+' || c."column" AS combo,
       a.value || ':' || b.value || ':' || c.value AS value
FROM w a JOIN w b ON a.request_id = b.request_id AND a.ci < b.ci JOIN w c ON c.request_id = a.request_id AND b.ci < c.ci
