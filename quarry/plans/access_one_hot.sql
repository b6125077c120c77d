-- Indicator positions in one vocabulary over all requests: columns in order, values ascending within a column.
WITH v AS (SELECT request_id, "column", value FROM (UNPIVOT (SELECT request_id, resource, mgr_id, role_rollup_1,
            role_rollup_2, role_deptname, role_title, role_family_desc, role_family FROM access_log)
           ON resource, mgr_id, role_rollup_1, role_rollup_2, role_deptname, role_title, role_family_desc, role_family
           INTO NAME "column" VALUE value)),
o AS (SELECT * FROM (VALUES ('resource', 0), ('mgr_id', 1), ('role_rollup_1', 2), ('role_rollup_2', 3),
        ('role_deptname', 4), ('role_title', 5), ('role_family_desc', 6), ('role_family', 7)) o("column", ci)),
d AS (SELECT DISTINCT v."column", v.value, o.ci FROM v JOIN o USING ("column")),
ix AS (SELECT "column", value, CAST(row_number() OVER (ORDER BY ci, value) - 1 AS INTEGER) AS "index" FROM d)
SELECT v.request_id, v."column", v.value, ix."index" FROM v JOIN ix USING ("column", value)
