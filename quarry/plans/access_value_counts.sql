-- Occurrences of each value of the nine code columns among labelled requests.
WITH l AS (SELECT resource, mgr_id, role_rollup_1, role_rollup_2, role_deptname, role_title, role_family_desc, role_family, role_code FROM access_log WHERE action IS NOT NULL)
SELECT "column", value, count(*) AS n
FROM (UNPIVOT l ON resource, mgr_id, role_rollup_1, role_rollup_2, role_deptname, role_title, role_family_desc, role_family, role_code INTO NAME "column" VALUE value)
GROUP BY 1, 2
