-- Per model: probability that a labelled positive outscores a labelled negative, ties one half.
WITH s AS (SELECT m.model, m.score, a.action = 1 AS pos FROM model_scores m JOIN access_log a USING (request_id)
           WHERE a.action IS NOT NULL),
c AS (SELECT model, score, sum(CAST(pos AS INT)) AS p, sum(CAST(NOT pos AS INT)) AS q FROM s GROUP BY 1, 2),
r AS (SELECT model, score, p, q, coalesce(sum(p) OVER (PARTITION BY model ORDER BY score DESC
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above FROM c)
SELECT model, CAST(sum(p) AS BIGINT) AS n_pos, CAST(sum(q) AS BIGINT) AS n_neg,
       CASE WHEN sum(p) > 0 AND sum(q) > 0 THEN sum(q * (above + 0.5 * p)) / (sum(p) * sum(q)) END AS auc
FROM r GROUP BY model
