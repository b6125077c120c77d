-- Rank-average blend of pending requests: ranks 0..n-1 per model (ties by id as text), averaged, ranked, scaled.
WITH p AS (SELECT m.* FROM model_scores m JOIN access_log a USING (request_id) WHERE a.action IS NULL),
r AS (SELECT request_id, row_number() OVER (PARTITION BY model ORDER BY score, CAST(request_id AS VARCHAR)) - 1 AS rk FROM p),
a AS (SELECT request_id, avg(rk) AS av FROM r GROUP BY 1),
f AS (SELECT request_id, row_number() OVER (ORDER BY av, CAST(request_id AS VARCHAR)) - 1 AS r2, count(*) OVER () AS n FROM a)
SELECT request_id, CASE WHEN n = 1 THEN 0.0 ELSE r2 / (n - 1) END AS score FROM f
