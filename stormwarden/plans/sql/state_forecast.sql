WITH RECURSIVE paths AS (
    SELECT model_name, from_state AS state, 0 AS steps_ahead, from_state AS reached, 1::DOUBLE AS chance
    FROM markov_risk_model
    WHERE from_state = to_state
    UNION ALL
    SELECT paths.model_name, state, steps_ahead + 1, to_state, chance * p
    FROM paths
    JOIN markov_risk_model m ON m.model_name = paths.model_name AND from_state = reached
    WHERE steps_ahead < 3
),
latest AS (
    SELECT * FROM assign_states QUALIFY period = max(period) OVER (PARTITION BY model_name, entity)
)
SELECT model_name, entity, steps_ahead, period, state,
    sum(if(reached = 'low', chance, 0)) AS p_low,
    sum(if(reached = 'medium', chance, 0)) AS p_medium,
    sum(if(reached = 'high', chance, 0)) AS p_high
FROM latest
JOIN paths USING (model_name, state)
GROUP BY model_name, entity, steps_ahead, period, state
