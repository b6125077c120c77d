-- Two-dimensional counts of equal-width bins for each pair of four code columns.
WITH l AS (SELECT request_id, resource, mgr_id, role_rollup_1, role_rollup_2 FROM access_log WHERE action IS NOT NULL),
v AS (SELECT request_id, "column", CAST(value AS DOUBLE) AS v,
             CASE "column" WHEN 'resource' THEN 0 WHEN 'mgr_id' THEN 1 WHEN 'role_rollup_1' THEN 2 ELSE 3 END AS ci
      FROM (UNPIVOT l ON resource, mgr_id, role_rollup_1, role_rollup_2 INTO NAME "column" VALUE value)),
r AS (SELECT "column", min(v) AS mn, max(v) AS mx FROM v GROUP BY 1),
e AS (SELECT r."column", b.bin, mn + (b.bin - 1) * ((mx - mn) / 10) AS lo, mn + b.bin * ((mx - mn) / 10) AS hi, mn, mx
      FROM r CROSS JOIN range(1, 11) b(bin)),
vb AS (SELECT v.request_id, v."column", v.ci, min(e.bin) AS bin FROM v JOIN e ON e."column" = v."column" AND (
        (e.mx = e.mn AND e.bin = 1) OR (e.mx > e.mn AND ((v.v >= e.lo AND v.v < e.hi) OR (v.v = e.mx AND e.bin = 10))))
       GROUP BY 1, 2, 3)
SELECT a."column" AS col_a, b."column" AS col_b, CAST(a.bin AS INTEGER) AS bin_a, CAST(b.bin AS INTEGER) AS bin_b, count(*) AS n
FROM vb a JOIN vb b ON a.request_id = b.request_id AND a.ci < b.ci
GROUP BY 1, 2, 3, 4
