SELECT model_name, entity, state AS from_state,
    lead(state) OVER (PARTITION BY model_name, entity ORDER BY period) AS to_state
FROM assign_states
WHERE fold = 'train'
