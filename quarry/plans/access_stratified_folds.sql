-- Ten folds per class by request_id order: fold = floor((i - 1) * 10 / n_class).
SELECT request_id, action,
       CAST(floor((row_number() OVER (PARTITION BY action ORDER BY request_id) - 1) * 10
                  / count(*) OVER (PARTITION BY action)) AS INTEGER) AS fold
FROM access_log WHERE action IS NOT NULL
