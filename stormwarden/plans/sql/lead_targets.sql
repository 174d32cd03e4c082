WITH ahead AS (
    SELECT entity, period, if(period >= cutoff, 'test', 'train') AS split, temp_mean, prec_mean,
        lead(temp_mean, 1) OVER history AS temp_t1,
        lead(prec_mean, 1) OVER history AS prec_t1,
        lead(prec_mean, 3) OVER history AS prec_t3
    FROM temporal_split
    JOIN fallback_join USING (entity, period)
    WINDOW history AS (PARTITION BY entity ORDER BY period)
)
SELECT *
FROM (
    SELECT 'temp_t1' AS target, entity, period, split, temp_mean AS current_value, temp_t1 AS target_value FROM ahead
    UNION ALL SELECT 'prec_t1', entity, period, split, prec_mean, prec_t1 FROM ahead
    UNION ALL SELECT 'prec_t3', entity, period, split, prec_mean, prec_t3 FROM ahead
)
WHERE current_value IS NOT NULL AND target_value IS NOT NULL
