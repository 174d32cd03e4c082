WITH sweep AS (
    SELECT model_name, step, threshold,
        count(*) FILTER (posterior >= threshold AND label = 1) AS tp,
        count(*) FILTER (posterior >= threshold AND label = 0) AS fp,
        count(*) FILTER (posterior < threshold AND label = 1) AS fn,
        coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
    FROM tested_posteriors
    JOIN decision_thresholds ON posterior IS NOT NULL
    GROUP BY model_name, step, threshold
),
ranking AS (
    SELECT model_name, count(*) AS n, sum(label)::BIGINT AS n_positive,
        coalesce(avg(hit_rate) FILTER (label = 1), 0) AS average_precision,
        coalesce(
            (sum(mid_rank) FILTER (label = 1) - n_positive * (n_positive + 1) / 2)
                / nullif(n_positive * (n - n_positive), 0),
            0
        ) AS roc_auc
    FROM (
        SELECT model_name, label,
            avg(label) OVER (PARTITION BY model_name ORDER BY round(posterior, 12) DESC) AS hit_rate,
            (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
        FROM tested_posteriors
        WINDOW rising AS (PARTITION BY model_name ORDER BY round(posterior, 12))
    )
    GROUP BY model_name
)
SELECT model_name, n, n_positive, threshold,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    f1, average_precision, roc_auc
FROM sweep
JOIN ranking USING (model_name)
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, step) = 1
