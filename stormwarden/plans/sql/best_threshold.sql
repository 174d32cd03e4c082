SELECT model_name, fold, step, threshold, f1
FROM f1_sweep
QUALIFY row_number() OVER (PARTITION BY model_name, fold ORDER BY f1 DESC, step) = 1
