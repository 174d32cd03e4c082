WITH members AS (
    SELECT 'panel' AS scope, label FROM label_panel
    UNION ALL SELECT 'observed', label FROM fallback_join WHERE temp_n IS NOT NULL
    UNION ALL SELECT split, label FROM temporal_split
    UNION ALL SELECT 'before_cutoff', label FROM temporal_split WHERE period < cutoff
)
SELECT scope, count(label) AS n, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
    avg(label) AS prevalence, negatives / greatest(positives, 1) AS imbalance
FROM (SELECT unnest(['panel', 'observed', 'train', 'validation', 'test', 'before_cutoff']) AS scope)
LEFT JOIN members USING (scope)
GROUP BY scope
