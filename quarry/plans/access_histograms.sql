-- Ten equal-width bins per column over labelled requests: lo <= v < hi, the maximum in bin 10.
WITH l AS (SELECT CAST(action AS BIGINT) AS action, resource, mgr_id, role_rollup_1, role_rollup_2, role_deptname, role_title, role_family_desc, role_family, role_code FROM access_log WHERE action IS NOT NULL),
v AS (SELECT "column", CAST(value AS DOUBLE) AS v FROM (UNPIVOT l ON action, resource, mgr_id, role_rollup_1, role_rollup_2, role_deptname, role_title, role_family_desc, role_family, role_code INTO NAME "column" VALUE value)),
r AS (SELECT "column", min(v) AS mn, max(v) AS mx FROM v GROUP BY 1),
b AS (SELECT r."column", CAST(b.bin AS INTEGER) AS bin, mn + (b.bin - 1) * ((mx - mn) / 10) AS lo,
             mn + b.bin * ((mx - mn) / 10) AS hi, mn, mx FROM r CROSS JOIN range(1, 11) b(bin))
SELECT b."column", b.bin, b.lo, b.hi, count(v.v) AS n
FROM b LEFT JOIN v ON v."column" = b."column" AND (
  (b.mx = b.mn AND b.bin = 1) OR
  (b.mx > b.mn AND ((v.v >= b.lo AND v.v < b.hi) OR (v.v = b.mx AND b.bin = 10 AND NOT (v.v >= b.lo AND v.v < b.hi)))))
GROUP BY 1, 2, 3, 4
