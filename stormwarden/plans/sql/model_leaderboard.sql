WITH tested AS (
    SELECT model_name, threshold,
        coalesce(2 * sum(n * actual * predicted) / nullif(sum(n * (actual + predicted)), 0), 0) AS f1
    FROM confusion_matrix
    GROUP BY model_name, threshold
)
SELECT model_name, threshold, n AS n_test, f1, average_precision, roc_auc,
    (row_number() OVER (ORDER BY f1 DESC, model_name))::INTEGER AS rank, rank = 1 AS is_best
FROM tested
JOIN ranking_metrics USING (model_name)
WHERE fold = 'test'
