WITH board AS (
    SELECT *, CASE WHEN probability >= upper THEN 'high' WHEN probability < lower THEN 'low' ELSE 'medium' END AS state
    FROM current_scores
    JOIN state_thresholds USING (model_name)
    QUALIFY period = max(period) OVER (PARTITION BY model_name, entity)
)
SELECT b.model_name, entity, period, score_id, probability, state, p AS p_high_next
FROM board b
JOIN markov_risk_model m ON m.model_name = b.model_name AND from_state = state AND to_state = 'high'
