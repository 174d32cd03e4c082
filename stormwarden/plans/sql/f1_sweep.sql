SELECT model_name, fold, step, threshold,
    count(*) FILTER (probability >= threshold AND label = 1) AS tp,
    count(*) FILTER (probability >= threshold AND label = 0) AS fp,
    count(*) FILTER (probability < threshold AND label = 1) AS fn,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM label_scores
JOIN decision_thresholds ON probability IS NOT NULL
GROUP BY model_name, fold, step, threshold
