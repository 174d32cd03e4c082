SELECT model_name, fold, count(*) AS n, sum(label)::BIGINT AS n_positive,
    coalesce(avg(hit_rate) FILTER (label = 1), 0) AS average_precision,
    coalesce(
        (sum(mid_rank) FILTER (label = 1) - n_positive * (n_positive + 1) / 2)
            / nullif(n_positive * (n - n_positive), 0),
        0
    ) AS roc_auc
FROM (
    SELECT model_name, fold, label,
        avg(label) OVER (PARTITION BY model_name, fold ORDER BY probability DESC) AS hit_rate,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM label_scores
    WHERE probability IS NOT NULL
    WINDOW rising AS (PARTITION BY model_name, fold ORDER BY probability)
)
GROUP BY model_name, fold
