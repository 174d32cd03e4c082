SELECT model_name, entity, period, fold, probability,
    CASE WHEN probability >= upper THEN 'high' WHEN probability < lower THEN 'low' ELSE 'medium' END AS state
FROM current_scores
JOIN state_thresholds USING (model_name)
