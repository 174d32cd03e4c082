WITH stated AS (
    SELECT *, CASE WHEN posterior >= upper THEN 'high' WHEN posterior < lower THEN 'low' ELSE 'medium' END AS state
    FROM bayes_posterior
    JOIN state_thresholds USING (model_name)
)
SELECT s.model_name, entity, period, fold, posterior, state, p AS p_high_next, 0.7 * posterior + 0.3 * p AS score,
    CASE WHEN score >= 0.5 THEN 'red' WHEN score >= 0.25 THEN 'orange' WHEN score >= 0.1 THEN 'yellow' ELSE 'none' END
        AS level
FROM stated s
JOIN markov_risk_model m ON m.model_name = s.model_name AND from_state = state AND to_state = 'high'
