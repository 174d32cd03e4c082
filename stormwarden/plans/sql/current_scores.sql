SELECT model_name, entity, score_month AS period, fold, score_id,
    CASE WHEN probability BETWEEN 0 AND 1 AND NOT isnan(probability) THEN probability END AS probability
FROM model_scores
QUALIFY row_number() OVER (PARTITION BY model_name, entity, score_month ORDER BY scored_at DESC, score_id DESC) = 1
