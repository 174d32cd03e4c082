SELECT * EXCLUDE (fold),
    row_number() OVER (PARTITION BY model_name, period ORDER BY round(score, 12) DESC NULLS LAST, entity) AS rank
FROM alert_history
QUALIFY period = max(period) OVER (PARTITION BY model_name)
