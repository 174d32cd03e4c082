WITH tested AS (
    SELECT model_name, label, position AS reached
    FROM alert_history
    JOIN label_scores USING (model_name, entity, period, fold)
    JOIN alert_levels USING (level)
    WHERE fold = 'test'
)
SELECT model_name, level,
    count(*) FILTER (reached = position) AS n,
    count(*) FILTER (reached = position AND label = 1) AS n_positive,
    coalesce(avg(label) FILTER (reached <= position), 0) AS "precision",
    coalesce(avg((reached <= position)::INTEGER) FILTER (label = 1), 0) AS recall
FROM tested
JOIN alert_levels ON true
GROUP BY model_name, level
