-- Per model and distinct score t on labelled requests: shares of negatives and positives scoring >= t.
WITH s AS (SELECT m.model, m.score, a.action = 1 AS pos FROM model_scores m JOIN access_log a USING (request_id)
           WHERE a.action IS NOT NULL),
c AS (SELECT model, score, sum(CAST(pos AS INT)) AS p, sum(CAST(NOT pos AS INT)) AS q FROM s GROUP BY 1, 2),
r AS (SELECT model, score, sum(p) OVER w AS cp, sum(q) OVER w AS cq, sum(p) OVER (PARTITION BY model) AS np,
             sum(q) OVER (PARTITION BY model) AS nq
      FROM c WINDOW w AS (PARTITION BY model ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT model, score AS threshold, CASE WHEN nq > 0 THEN cq / nq END AS fpr, CASE WHEN np > 0 THEN cp / np END AS tpr FROM r
