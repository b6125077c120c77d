-- AUC of each weighting of three models in steps of ten percent; best by AUC, then by the larger weights in order.
WITH w AS (
  SELECT CAST(a * 10 AS INTEGER) AS logistic_pct, CAST(b * 10 AS INTEGER) AS boosted_pct, CAST(100 - a * 10 - b * 10 AS INTEGER) AS forest_pct
  FROM range(0, 11) x(a), range(0, 11) y(b) WHERE a + b <= 10
), s AS (
  SELECT request_id, max(score) FILTER (model = 'logistic') AS l, max(score) FILTER (model = 'boosted') AS b, max(score) FILTER (model = 'forest') AS f
  FROM model_scores GROUP BY 1
), t AS (
  SELECT w.*, round((logistic_pct * l + boosted_pct * b + forest_pct * f) / 100, 9) AS score, action
  FROM s JOIN access_log USING (request_id), w WHERE action IS NOT NULL AND l + b + f IS NOT NULL
), c AS (SELECT logistic_pct, boosted_pct, forest_pct, score, count(*) FILTER (action = 1) AS p, count(*) FILTER (action <> 1) AS q FROM t GROUP BY ALL),
r AS (
  SELECT *, coalesce(sum(p) OVER (PARTITION BY logistic_pct, boosted_pct ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above FROM c
), a AS (
  SELECT logistic_pct, boosted_pct, forest_pct, CASE WHEN sum(p) > 0 AND sum(q) > 0 THEN sum(q * (above + 0.5 * p)) / (sum(p) * sum(q)) END AS auc FROM r GROUP BY ALL
)
SELECT w.*, a.auc, a.auc IS NOT NULL AND row_number() OVER (ORDER BY round(a.auc, 9) DESC NULLS LAST, w.logistic_pct DESC, w.boosted_pct DESC) = 1 AS best
FROM w LEFT JOIN a USING (logistic_pct, boosted_pct, forest_pct)
