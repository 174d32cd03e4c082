WITH staged AS (
    SELECT model_name, label,
        unnest(['logged', 'fused']) AS stage, unnest([probability, round(posterior, 12)]) AS chance
    FROM bayes_posterior
    WHERE fold = 'test' AND probability IS NOT NULL
),
sweep AS (
    SELECT model_name, stage, threshold,
        coalesce(
            2 * sum(label) FILTER (chance >= threshold) / nullif(count(*) FILTER (chance >= threshold) + sum(label), 0),
            0
        ) AS f1
    FROM staged
    JOIN decision_thresholds ON true
    GROUP BY model_name, stage, threshold
),
ranking AS (
    SELECT model_name, stage, count(*) AS n, sum(label)::BIGINT AS n_positive,
        coalesce(avg(hit_rate) FILTER (label = 1), 0) AS average_precision,
        coalesce(
            (sum(mid_rank) FILTER (label = 1) - n_positive * (n_positive + 1) / 2)
                / nullif(n_positive * (n - n_positive), 0),
            0
        ) AS roc_auc
    FROM (
        SELECT *, avg(label) OVER (PARTITION BY model_name, stage ORDER BY chance DESC) AS hit_rate,
            (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
        FROM staged
        WINDOW rising AS (PARTITION BY model_name, stage ORDER BY chance)
    )
    GROUP BY model_name, stage
)
SELECT model_name, stage, n, n_positive, threshold, f1, average_precision, roc_auc
FROM sweep
JOIN ranking USING (model_name, stage)
QUALIFY row_number() OVER (PARTITION BY model_name, stage ORDER BY f1 DESC, threshold) = 1
