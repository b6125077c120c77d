-- Pearson correlation of every ordered pair of the decision and the nine codes; null for constant columns.
WITH l AS (SELECT request_id, CAST(action AS BIGINT) AS action, resource, mgr_id, role_rollup_1, role_rollup_2, role_deptname, role_title, role_family_desc, role_family, role_code FROM access_log WHERE action IS NOT NULL),
v AS (SELECT request_id, "column", CAST(value AS DOUBLE) AS v FROM (UNPIVOT l ON action, resource, mgr_id, role_rollup_1, role_rollup_2, role_deptname, role_title, role_family_desc, role_family, role_code INTO NAME "column" VALUE value)),
sd AS (SELECT "column", stddev_pop(v) AS s FROM v GROUP BY 1)
SELECT a."column" AS col_a, b."column" AS col_b,
       CASE WHEN sa.s = 0 OR sb.s = 0 THEN NULL WHEN a."column" = b."column" THEN 1.0 ELSE corr(a.v, b.v) END AS r
FROM v a JOIN v b ON a.request_id = b.request_id JOIN sd sa ON sa."column" = a."column" JOIN sd sb ON sb."column" = b."column"
GROUP BY a."column", b."column", sa.s, sb.s
