-- Distinct values per code column (exact; the estimate is exact below a thousand values).
WITH v AS (SELECT "column", value FROM (UNPIVOT (SELECT resource, mgr_id, role_rollup_1, role_rollup_2, role_deptname, role_title, role_family_desc, role_family, role_code FROM access_log) ON resource, mgr_id, role_rollup_1, role_rollup_2, role_deptname, role_title, role_family_desc, role_family, role_code INTO NAME "column" VALUE value))
SELECT "column", CAST(count(DISTINCT value) AS DOUBLE) AS estimate FROM v GROUP BY 1
